"""Tests for delivery with retries. Receivers run on executors, so they log their calls to a file."""

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import from_json, lit

from firmlake.jobs.delivery import DeliveryChannel
from firmlake.operators.delivery import RetryPolicy, to_messages, attempt_delivery
from firmlake.plans.crm import dead_letters, deliver_with_retry
from firmlake.sources.lake import KeyedTable
from firmlake.sources.tables import CRM_EVENTS, read_table
from tests.brute_force import read_rows
from tests.support import make_df, values


@pytest.fixture
def log(tmp_path):
    """Return a function that appends any given entries to a log file and returns all logged entries."""
    path = tmp_path / "log"
    path.touch()

    def append_and_read(*entries):
        with path.open("a") as file:
            file.writelines(f"{json.dumps(entry)}\n" for entry in entries)
        return [json.loads(line) for line in path.read_text().splitlines()]

    return append_and_read


@pytest.fixture
def channel(lake, log):
    """Return a channel that allows two attempts per call and accepts record ``n`` on attempt ``n``."""

    def receiver(delivery):
        log([delivery.key, delivery.attempt])
        if delivery.attempt < json.loads(delivery.payload)["id"]:
            raise ValueError("bad record")

    return DeliveryChannel(
        lake.ops, receiver, RetryPolicy(max_attempts=2, wait=lambda seconds: None)
    )


def records(spark, *ids):
    return make_df(
        spark, "id bigint, note string", [(record_id, None) for record_id in ids]
    )


def test_backoff_doubles_up_to_max_delay():
    policy = RetryPolicy(base_delay_s=1, max_delay_s=10)
    assert [policy.nominal_delay(failures) for failures in (1, 2, 10, 5000)] == [
        1,
        2,
        10,
        10,
    ]


def test_delivery_is_idempotent_and_dead_letters_after_max_attempts(
    spark, channel, log
):
    for _ in range(2):
        assert channel.deliver(records(spark, 1, 2, 3, 3), "id") == 1
        outcomes = values(channel.outcomes(spark), "delivery_key", "status", "attempts")
        assert outcomes == [
            ("1", "delivered", 1),
            ("2", "delivered", 2),
            ("3", "dead_letter", 2),
        ]
    assert values(channel.dead_letters(spark)) == [
        ("3", '{"id":3,"note":null}', "bad record", 2)
    ]
    assert sorted(log()) == [["1", 1], ["2", 1], ["2", 2], ["3", 1], ["3", 2]]


def test_restarted_replay_skips_recorded_deliveries(spark, channel, log, monkeypatch):
    def upsert_then_fail(table, df, upsert=KeyedTable.upsert):
        upsert(table, df)
        raise InterruptedError

    channel.deliver(records(spark, 1, 3, 9), "id")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        channel.replay(spark)
    assert channel.replay(spark) == 1
    assert values(channel.dead_letters(spark), "delivery_key", "attempts") == [("9", 6)]
    assert sorted(key for key, _ in log()) == ["1"] + ["3"] * 3 + ["9"] * 6


def test_delivery_prunes_date_partitions_and_recovers_dead_letters_after_interruption(
    spark, channel, log, monkeypatch
):
    def fail_upsert(table, df):
        raise InterruptedError

    def deliver(day, *ids):
        return channel.deliver(
            records(spark, *ids).withColumn("day", lit(day).cast("date")),
            "id",
            day="day",
        )

    deliver("2026-06-01", 1)
    # Add a corrupt file to verify that the first day's partition is never read.
    Path(channel.folder, "outcomes", "dt=2026-06-01", "broken.parquet").write_text(
        "not parquet"
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", fail_upsert)
        deliver("2026-06-02", 3)
    assert deliver("2026-06-02", 3) == 1
    assert values(channel.dead_letters(spark), "payload") == ['{"id":3,"note":null}']
    assert sorted(log()) == [["1", 1], ["3", 1], ["3", 2]]


def test_non_retryable_error_is_not_retried(spark, channel):
    strict_channel = replace(
        channel, policy=replace(channel.policy, retry_on=(ConnectionError,))
    )
    strict_channel.deliver(records(spark, 2), "id")
    assert values(strict_channel.dead_letters(spark), "attempts") == [1]


def test_senders_option_sets_partition_count(spark, channel, log):
    limited_channel = replace(
        channel,
        receiver=lambda delivery: log(TaskContext.get().partitionId()),
        senders=3,
    )
    limited_channel.deliver(records(spark, *range(30)), "id")
    assert set(log()) == {0, 1, 2}


def test_backoffs_within_a_batch_overlap(spark, log):
    def fail_delivery(delivery):
        raise ConnectionError

    messages_df = to_messages(records(spark, *range(50)), "id").coalesce(1)
    outcomes_df = attempt_delivery(
        messages_df, fail_delivery, RetryPolicy(jitter=False, wait=log)
    )
    assert values(outcomes_df, "delay_s") == [15.0] * 50
    assert log() == [1, 2, 4, 8]


def test_sample_events_are_retried_with_backoff_during_simulated_outage(spark, tables):
    outcomes = values(deliver_with_retry(spark, tables))
    assert [row[0] for row in outcomes] == sorted(
        {event["event_id"] for event in read_rows(tables, "crm_events")}
    )
    for event_id, status, attempts, error, nominal_delay, jittered_delay in outcomes:
        failures = max(0, event_id % 50 - 38)
        expected = (
            ("delivered", failures + 1, None)
            if failures < 5
            else ("dead_letter", 5, "receiver busy")
        )
        assert (status, attempts, error) == expected
        assert nominal_delay == 2 ** (attempts - 1) - 1
        assert nominal_delay / 2 <= jittered_delay <= nominal_delay
    assert len({row[5] for row in outcomes if row[2] == 5}) > 1


def test_dead_letter_payload_contains_full_event(spark, tables):
    expected_df = (
        read_table(spark, tables, "crm_events")
        .filter("pmod(event_id, 50) >= 43")
        .distinct()
    )
    parsed_df = dead_letters(spark, tables).select(
        from_json("payload", CRM_EVENTS).alias("event")
    )
    assert values(parsed_df.select("event.*")) == values(expected_df)
