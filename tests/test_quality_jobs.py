"""Tests for the quality gates, quarantine replay and service-level audit. Mojibake samples are synthetic."""

import pytest

from firmlake.jobs import quality
from firmlake.operators.texts import with_language_profile
from firmlake.operators.validation import (
    QualityGateError,
    enforce_quality_gate,
    summarize_validation,
    with_errors,
)
from firmlake.sources import tables as schemas
from tests.support import at, make_df, to_mojibake, values

CORPORATE_NUMBER = "1234567890123"


def record(record_id, source="crawl", day="06-01", **fields):
    return {
        "record_id": record_id,
        "source": source,
        "ingested_at": at(day),
        "company_name": "A社",
        **fields,
    }


def make_record_batch(source, first_id, size, invalid_count):
    return [
        record(first_id + n, source, company_name="" if n < invalid_count else "A社")
        for n in range(size)
    ]


def test_validation_reports_all_errors_in_rule_order(spark):
    valid = record(
        1, corporate_number=CORPORATE_NUMBER, postal_code="150-0031", employee_count=52
    )
    invalid = record(
        2, company_name="", corporate_number="bad", postal_code="1", employee_count=-1
    )
    records_df = make_df(spark, schemas.COMPANY_RECORDS, [valid, invalid])
    expected_errors = [
        "company_name is required",
        "invalid corporate_number: bad",
        "invalid postal_code: 1",
        "employee_count must be a non-negative integer",
    ]
    assert values(with_errors(records_df), "errors") == [[], expected_errors]
    assert values(summarize_validation(records_df)) == [(2, 1, 0.5, False, 1, 1, 1, 1)]


def test_quality_gate_publishes_at_exact_threshold_and_is_idempotent(spark, lake):
    records_df = make_df(
        spark,
        schemas.COMPANY_RECORDS,
        make_record_batch("crawl", 0, 200, 1) * 2
        + make_record_batch("registry", 200, 200, 2),
    )
    for _ in range(2):
        report = values(
            quality.apply_quality_gate(records_df, lake.silver),
            "outcome",
            "published_rows",
            "quarantined_rows",
        )
        assert report == [("published", 199, 1), ("quarantined", 0, 200)]


def test_strict_mode_raises_with_pass_rate_and_publishes_nothing(spark, lake):
    records_df = make_df(
        spark,
        schemas.COMPANY_RECORDS,
        make_record_batch("crawl", 0, 10, 0)
        + make_record_batch("registry", 10, 200, 2),
    )
    with pytest.raises(QualityGateError, match="99.00%.*source=registry"):
        quality.apply_quality_gate(records_df, lake.silver, strict=True)
    assert quality.published_records(lake.silver).read(spark).isEmpty()


def test_empty_input_reports_not_ok_without_raising(spark, lake):
    empty_df = make_df(spark, schemas.COMPANY_RECORDS, [])
    assert values(summarize_validation(empty_df), "total", "pass_rate", "ok") == [
        (0, 0.0, False)
    ]
    enforce_quality_gate(summarize_validation(empty_df))
    assert quality.apply_quality_gate(empty_df, lake.silver, strict=True).isEmpty()


def test_replay_publishes_recovered_records_once_and_keeps_invalid_quarantined(
    spark, lake
):
    records = [
        record(1, day="06-02", corporate_number=CORPORATE_NUMBER),
        record(2, corporate_number="1-2345-6789-0123"),
        record(3, postal_code="〒150 0031", employee_count=-4),
        record(4, corporate_number="12"),
    ]
    quality.apply_quality_gate(
        make_df(spark, schemas.COMPANY_RECORDS, records), lake.silver, min_pass_rate=0
    )
    first_replay = values(
        quality.replay_quarantined_records(spark, lake.silver), "record_id", "status"
    )
    assert first_replay == [(2, "skipped"), (3, "recovered"), (4, "still_invalid")]
    assert values(
        quality.replay_quarantined_records(spark, lake.silver), "record_id"
    ) == [4]
    published_df = quality.published_records(lake.silver).read(spark)
    assert values(published_df, "record_id", "postal_code") == [
        (1, None),
        (3, "150-0031"),
    ]


def test_replay_releases_failed_batch_only_when_requested(spark, lake):
    records = [record(1), record(2, employee_count=-1), record(3, company_name="")]
    quality.apply_quality_gate(
        make_df(spark, schemas.COMPANY_RECORDS, records), lake.silver
    )
    published = quality.published_records(lake.silver)
    quarantined = quality.quarantined_records(lake.silver)
    assert values(
        quality.replay_quarantined_records(spark, lake.silver), "record_id"
    ) == [2, 3]
    assert (
        values(published.read(spark), "record_id"),
        values(quarantined.read(spark), "record_id"),
    ) == ([2], [1, 3])
    quality.replay_quarantined_records(spark, lake.silver, release_batches=True)
    assert (
        values(published.read(spark), "record_id"),
        values(quarantined.read(spark), "record_id"),
    ) == ([1, 2], [3])


def test_language_profile_handles_mixed_script_and_null_text(spark):
    df = make_df(spark, "text string", [("港の倉庫にRobotを導入。",), (None,)])
    profiles = values(with_language_profile(df, "text").drop("text"))
    assert profiles == [
        (0, 0.0, False, False, "empty"),
        (14, 0.615, True, False, "japanese"),
    ]


def test_text_routing_and_repair_are_idempotent(spark, lake):
    contents = [
        "求人",
        "",
        "hiring",
        to_mojibake("お知らせです"),
        to_mojibake("お知らせです")[:-1],
        "求人",
    ]
    texts_df = make_df(
        spark,
        quality.TEXTS_SCHEMA,
        [("title", str(n), text) for n, text in enumerate(contents)] * 2,
    )
    for _ in range(2):
        quality.apply_language_gate(texts_df, lake.silver)
        quality.repair_quarantined_texts(spark, lake.silver)
        published = values(
            quality.published_texts(lake.silver).read(spark), "text_id", "text"
        )
        assert published == [("0", "求人"), ("3", "お知らせです"), ("5", "求人")]
        assert values(quality.recrawl_queue(lake.silver).read(spark), "text_id") == [
            "4"
        ]
        routes = [
            route
            for _, route in values(
                quality.read_text_routes(spark, lake.silver), "text_id", "route"
            )
        ]
        assert routes == [
            "publish",
            "drop",
            "quarantine_language",
            *["quarantine_encoding"] * 2,
            "publish",
        ]


def test_language_gate_accepts_latin_text_when_japanese_is_not_required(spark, lake):
    quality.apply_language_gate(
        make_df(spark, quality.TEXTS_SCHEMA, [("title", "1", "hiring")]),
        lake.silver,
        require_japanese=False,
    )
    assert values(quality.read_text_routes(spark, lake.silver), "route") == ["publish"]


def test_language_gate_updates_route_when_text_or_check_result_changes(spark, lake):
    def run_gate(contents, **options):
        rows = [("summary", str(n), text) for n, text in enumerate(contents)]
        quality.apply_language_gate(
            make_df(spark, quality.TEXTS_SCHEMA, rows), lake.silver, **options
        )

    run_gate(["hiring", "旧版", "求人", to_mojibake("お知らせです"), None, "不変"])
    quality.repair_quarantined_texts(spark, lake.silver)
    run_gate(["hiring", "新版", "", "書き直し", None], require_japanese=False)
    routes = [
        route
        for _, route in values(
            quality.read_text_routes(spark, lake.silver), "text_id", "route"
        )
    ]
    assert routes == ["publish", "publish", "drop", "publish", "drop", "publish"]
    published = values(
        quality.published_texts(lake.silver).read(spark), "text_id", "text"
    )
    assert published == [
        ("0", "hiring"),
        ("1", "新版"),
        ("3", "書き直し"),
        ("5", "不変"),
    ]


def test_audit_is_idempotent_per_run_and_alerts_on_missing_metrics(spark, lake):
    company = {
        "company_id": "c",
        "company_name": "A",
        "prefecture_code": "13",
        "address": "x",
    }
    rows_by_schema = {
        schemas.COMPANIES: [company],
        schemas.ACTIVITIES: [],
        schemas.CRM_EVENTS: [],
    }
    input_dfs = [
        make_df(spark, schema, rows) for schema, rows in rows_by_schema.items()
    ]
    for run_id in ("first", "first", "second"):
        report_df = quality.audit_service_levels(*input_dfs, lake.ops, run_id)
    missing_metrics = ["crm_latency_minutes", "freshness_minutes", "match_rate"]
    assert (
        values(report_df.filter("value IS NULL AND NOT met"), "metric")
        == missing_metrics
    )
    assert quality.quality_audit(lake.ops).read(spark).count() == 10
    assert values(quality.quality_alerts(lake.ops).read(spark), "metric") == sorted(
        missing_metrics * 2
    )
