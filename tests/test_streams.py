"""Tests for streaming restarts: each set of input files gets a new run, and a crash forces the last batch to replay.

The second set of files is always backdated by 30 days to simulate a restored backfill.
Email addresses are synthetic.
"""

import os
import time
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from firmlake.jobs import leads
from firmlake.jobs.contacts import contact_removals, publish_contacts
from firmlake.jobs.delivery import create_outage_simulation_channel
from firmlake.jobs.signals import activity_facts
from firmlake.sources import files
from firmlake.sources import tables as schemas
from firmlake.streaming import counters, crm, current
from firmlake.streaming.feed import Feed
from tests.support import DAY, at, make_df, values

CORPORATE_NUMBER = "1234567890123"


class CrashingFeed(Feed):
    """Feed that simulates a worst-case crash: after a batch is written but before Spark commits it to the checkpoint."""

    def start(self, df, write_batch, checkpoint):
        def write_and_crash(batch_df):
            write_batch(batch_df)
            raise InterruptedError("simulated crash")

        return super().start(df, write_and_crash, checkpoint)


@pytest.fixture
def run_with_restart(spark, tmp_path):
    def run(start_query, schema, initial_rows, restart_rows):
        landing_path = str(tmp_path / "landing")
        make_df(spark, schema, initial_rows).write.parquet(landing_path)
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            start_query(CrashingFeed(landing_path)).awaitTermination()
        initial_files = set(Path(landing_path).glob("*.parquet"))
        make_df(spark, schema, restart_rows).write.parquet(landing_path, mode="append")
        for file in set(Path(landing_path).glob("*.parquet")) - initial_files:
            os.utime(file, (time.time() - 30 * 86_400,) * 2)
        start_query(Feed(landing_path)).awaitTermination()

    return run


def activity(
    activity_id, event_time, activity_type="funding", company="a", arrived=None
):
    base_fields = {
        "activity_id": activity_id,
        "company_id": company,
        "activity_type": activity_type,
    }
    return {
        **base_fields,
        "activity_date": at(event_time),
        "created_at": at(arrived or event_time),
    }


def record(record_id, updated_at="06-01", arrived="06-10", name="A"):
    base_fields = {
        "record_id": record_id,
        "source": "crawl",
        "corporate_number": CORPORATE_NUMBER,
        "company_name": name,
    }
    return {**base_fields, "updated_at": at(updated_at), "ingested_at": at(arrived)}


def lead(event_id, lead_id, event_time, **fields):
    envelope = {
        "event_id": event_id,
        "tenant_id": 1,
        "crm": "hubspot",
        "object_type": "lead",
        "object_id": lead_id,
    }
    return {
        **envelope,
        "occurred_at": at(event_time),
        "received_at": at(event_time),
        "prefecture_code": "13",
        **fields,
    }


def test_feed_replays_table_in_batches_with_configured_state_partitions(
    spark, tables, lake
):
    feed = Feed.replaying(
        spark,
        schemas.table_path(tables, "opt_outs"),
        schemas.OPT_OUTS,
        f"{lake.ops}/replay",
    )
    feed = replace(feed, state_partitions=2)
    batch_sizes = []
    request_counts_df = feed.read(spark, schemas.OPT_OUTS).groupBy("request_id").count()
    query = feed.start(
        request_counts_df,
        lambda batch_df: batch_sizes.append(batch_df.count()),
        lake.checkpoints,
    )
    query.awaitTermination()
    assert (len(batch_sizes), sum(batch_sizes)) == (
        3,
        schemas.read_table(spark, tables, "opt_outs").count(),
    )
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") != "2"


def test_micro_batch_cleans_up_its_scratch_tables(spark, lake, tmp_path, monkeypatch):
    # Use an isolated directory, since other sessions may be writing to the configured one.
    shared_dir = str(tmp_path / "shared")
    monkeypatch.setattr(files, "shared_folder", lambda _: shared_dir)
    feed = Feed(str(tmp_path / "landing"))
    spark.range(3).write.parquet(feed.path)
    existing_df = files.materialized(spark.range(1))
    feed.start(
        feed.read(spark, "id bigint"), files.materialized, lake.checkpoints
    ).awaitTermination()
    assert len(files.list_names(spark, shared_dir)) == existing_df.count() == 1


def test_webhooks_are_ingested_exactly_once(spark, lake, run_with_restart):
    initial_event = lead(1, 1, "06-20")
    late_event = lead(2, 2, "01-01")
    run_with_restart(
        lambda feed: crm.land_webhooks(spark, feed, lake),
        schemas.CRM_EVENTS,
        [initial_event] * 2,
        [late_event, initial_event],
    )
    assert values(crm.landed_webhooks(lake.bronze).read(spark), "event_id") == [1, 2]


def test_out_of_order_record_updates_only_first_ingested_at(
    spark, lake, run_with_restart
):
    initial_rows = [record(1, "06-05")]
    restart_rows = [record(2, "06-01", arrived="06-02")]
    run_with_restart(
        lambda feed: current.resolve_continuously(spark, feed, lake),
        schemas.COMPANY_RECORDS,
        initial_rows,
        restart_rows,
    )
    (company,) = current.live_companies(lake.gold).read(spark).toArrow().to_pylist()
    assert (company["record_id"], company["first_ingested_at"]) == (1, at("06-02"))


def test_recent_updates_to_current_signals_are_appended_to_facts_once(
    spark, lake, run_with_restart
):
    initial_rows = [
        activity("1", "06-29T10:00"),
        activity("2", "06-30", "news"),
        activity("3", "01-01", "ir_filing"),
    ]
    restart_rows = [
        *initial_rows,
        activity("4", "06-30"),
        activity("5", "06-29", "news"),
    ]
    run_with_restart(
        lambda feed: current.track_signals(spark, feed, lake, DAY),
        schemas.ACTIVITIES,
        initial_rows,
        restart_rows,
    )
    assert values(current.current_signals(lake.gold).read(spark), "activity_id") == [
        "2",
        "3",
        "4",
    ]
    assert values(activity_facts(lake.gold).read(spark), "activity_id") == [
        "1",
        "2",
        "4",
    ]


def test_scoring_deduplicates_activities_and_does_not_reprocess_on_date_change(
    spark, lake, run_with_restart, tmp_path
):
    companies_df = make_df(
        spark, schemas.COMPANIES, [{"company_id": company_id} for company_id in "abc"]
    )

    def start_query(feed, score_date=DAY):
        return counters.score_continuously(
            feed, companies_df, make_df(spark, schemas.HEADCOUNTS, []), lake, score_date
        )

    initial_rows = [activity("1", "06-29"), activity("2", "06-29", company="b")]
    restart_rows = [
        *initial_rows,
        activity("3", "04-05", company="b"),
        activity("4", "06-01", company="unknown"),
    ]
    run_with_restart(start_query, schemas.ACTIVITIES, initial_rows, restart_rows)
    scores_df = counters.live_scores(lake.features, DAY).read(spark)
    assert values(scores_df, "company_id", "funding_intent") == [
        ("a", 0.5),
        ("b", 1.0),
        ("c", 0.0),
    ]

    next_week = DAY + timedelta(days=7)
    query = start_query(Feed(str(tmp_path / "landing")), next_week)
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 0
    assert values(
        counters.live_scores(lake.features, next_week).read(spark), "funding_intent"
    ) == [0.0, 0.5, 0.5]


def test_window_counts_include_events_arriving_months_late(
    spark, lake, run_with_restart
):
    initial_rows = [activity("1", "01-01T00:14:59"), activity("2", "06-30")]
    restart_rows = [*initial_rows, activity("3", "01-01", arrived="06-30")]
    run_with_restart(
        lambda feed: counters.count_signals(spark, feed, lake),
        schemas.ACTIVITIES,
        initial_rows,
        restart_rows,
    )
    assert values(
        counters.window_counts(lake.gold).read(spark), "signals", "late_signals"
    ) == [(1, 0), (2, 1)]


def test_alert_is_cleared_when_late_records_restore_hourly_pass_rate(
    spark, lake, run_with_restart
):
    initial_rows = [record(1, name=""), record(2, arrived="06-11", name="")]
    restart_rows = [
        initial_rows[0],
        *(record(record_id) for record_id in range(3, 202)),
    ]
    run_with_restart(
        lambda feed: counters.monitor_pass_rates(spark, feed, lake),
        schemas.COMPANY_RECORDS,
        initial_rows,
        restart_rows,
    )
    assert values(
        counters.hourly_pass_rates(lake.ops).read(spark), "total", "breached"
    ) == [(1, True), (200, False)]
    assert values(counters.pass_rate_alerts(lake.ops).read(spark), "total") == [1]


def test_lead_events_are_pushed_or_queued_once(spark, lake, run_with_restart):
    company = {
        "company_id": "c",
        "corporate_number": CORPORATE_NUMBER,
        "company_name": "青空物流",
        "prefecture_code": "13",
    }
    companies_df = make_df(spark, schemas.COMPANIES, [company])
    channel = create_outage_simulation_channel(f"{lake.ops}/crm")
    initial_rows = [
        lead(1, 1, "06-02", corporate_number=CORPORATE_NUMBER),
        lead(2, 2, "06-02", company_name="青空物流社"),
        lead(3, 3, "06-02"),
    ]
    restart_rows = [
        *initial_rows,
        lead(4, 1, "06-01"),
        lead(49, 3, "06-03", corporate_number=CORPORATE_NUMBER),
    ]
    run_with_restart(
        lambda feed: crm.sync_leads(feed, companies_df, channel, lake),
        schemas.CRM_EVENTS,
        initial_rows,
        restart_rows,
    )

    states = values(leads.lead_states(lake.silver).read(spark), "event_id", "action")
    assert states == [(1, "push"), (2, "review"), (49, "push")]
    assert values(channel.outcomes(spark), "delivery_key", "attempts") == [
        ("1", 1),
        ("49", 5),
    ]
    assert values(channel.dead_letters(spark), "delivery_key") == ["49"]
    assert values(
        leads.review_queue(lake.ops).read(spark), "typed_name", "company_name"
    ) == [("青空物流社", "青空物流")]
    assert values(leads.crawl_queue(lake.ops).read(spark), "event_id") == [3]


def test_opt_outs_hard_delete_contacts_and_record_earliest_request(
    spark, lake, run_with_restart
):
    contacts = [
        (n, "c", None, f"{n}@x.example", f"03-{n}", at(f"06-0{min(n, 2)}"))
        for n in (1, 2, 3)
    ]
    publish_contacts(
        make_df(spark, schemas.CONTACTS, contacts),
        make_df(spark, schemas.OPT_OUTS, []),
        lake,
    )
    initial_rows = [(10, "1@X.example", None, at("06-20"))]
    restart_rows = [
        (11, "1@x.example", "031", at("06-10")),
        (12, None, "032", at("06-21")),
    ]
    run_with_restart(
        lambda feed: crm.purge_opt_outs(spark, feed, lake),
        schemas.OPT_OUTS,
        initial_rows,
        restart_rows,
    )

    removals = values(
        contact_removals(lake.ops).read(spark), "contact_id", "request_id", "matched_on"
    )
    assert removals == [(1, 11, "both"), (2, 12, "phone")]
    lake_contents = str(
        [
            pq.ParquetFile(file).read().to_pylist()
            for file in Path(lake.root).rglob("*.parquet")
        ]
    )
    assert lake_contents.count("@x.example") == lake_contents.count("3@x.example") == 1
