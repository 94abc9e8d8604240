"""Tests for activity facts, the intent score formula and score persistence."""

from datetime import date, timedelta

from firmlake.jobs import features, signals
from firmlake.operators.intent import SCORES, with_scores
from firmlake.sources import tables as schemas
from tests.support import DAY, at, make_df, values

FEATURES = """
    job_postings_30d bigint, job_postings_prev_30d bigint, employee_growth_rate double, funding_events_90d bigint,
    news_mentions_30d bigint"""


def activity(activity_id, company, event_time, activity_type="job_posting", **fields):
    base_fields = {
        "activity_id": activity_id,
        "company_id": company,
        "activity_type": activity_type,
    }
    return {
        **base_fields,
        "activity_date": at(event_time),
        "created_at": at(event_time),
        **fields,
    }


def test_intent_formula_returns_expected_scores(spark):
    expected_scores = {
        (15, 5, 0.2, 1, 0): (1.0, 0.4, 0.5, 0.595),
        (0, 0, 0.0, 0, 0): (0.0, 0.0, 0.0, 0.0),
        (None, None, None, None, None): (0.0, 0.0, 0.0, 0.0),
        (7, 0, -0.1, 0, 0): (0.3333, 0.0, 0.0, 0.1167),
        (5, 5, 0.0, 0, 5): (0.3333, 0.0, 0.0, 0.1667),
        (3, 32, 0.0, 0, 0): (0.0312, 0.0, 0.0, 0.0109),
        (90, 3, 5.0, 20, 100): (1.0, 1.0, 1.0, 1.0),
    }
    features_df = make_df(spark, FEATURES, expected_scores)
    assert {
        row[:5]: row[5:]
        for row in values(with_scores(features_df), *features_df.columns, *SCORES)
    } == expected_scores


def test_overlapping_delta_runs_append_each_activity_once(spark, lake):
    activities = [
        activity("stale", "a", "06-27T23:59:59"),
        activity("first day only", "b", "06-28T23:59:59"),
        activity("both days", "c", "06-29", signal_strength=0.2),
        activity("overtaken", "d", "06-30", "news"),
        activity("future", "d", "07-05", "news"),
    ]
    make_df(spark, schemas.ACTIVITIES, activities * 2).write.parquet(lake.silver)
    for as_of in (DAY - timedelta(days=1), DAY, DAY):
        counts_df = signals.append_deltas(spark, lake.silver, lake.gold, as_of)
    assert values(counts_df) == [("job_posting", 1), ("news", 1)]
    facts = values(
        signals.activity_facts(lake.gold).read(spark), "activity_id", "signal_strength"
    )
    assert facts == [("both days", 1.0), ("first day only", 1.0), ("future", 1.0)]


def test_publish_activities_deduplicates_and_preserves_raw_rejected_rows(spark, lake):
    raw_rows = [
        activity("1", "a", "06-01", " NEWS", title="ＡＢ "),
        activity("2", "nobody", "06-01", " NEWS"),
    ]
    companies_df = make_df(spark, schemas.COMPANIES, [{"company_id": "a"}])
    for _ in range(2):
        signals.publish_activities(
            make_df(spark, schemas.ACTIVITIES, raw_rows * 2), companies_df, lake.silver
        )
    accepted_df = signals.accepted_activities(lake.silver).read(spark)
    assert values(accepted_df, "activity_type", "title", "signal_strength") == [
        ("news", "AB", 0.0)
    ]
    rejected_df = signals.rejected_activities(lake.silver).read(spark)
    assert values(rejected_df, "activity_type", "reject_reason") == [
        (" NEWS", "unknown_company")
    ]


def test_backfill_overwrites_only_requested_date_range(spark, lake):
    companies_df = make_df(spark, schemas.COMPANIES, [{"company_id": "a"}])
    headcounts_df = make_df(spark, schemas.HEADCOUNTS, [])
    for score_date in (date(2026, 6, 2), DAY):
        features.write_daily_scores(
            companies_df,
            make_df(spark, schemas.ACTIVITIES, []),
            headcounts_df,
            lake.features,
            score_date,
        )
    late_activities_df = make_df(
        spark, schemas.ACTIVITIES, [activity("1", "a", "06-02", "funding")]
    )
    features.backfill_scores(
        companies_df,
        late_activities_df,
        headcounts_df,
        lake.features,
        date(2026, 6, 1),
        date(2026, 6, 2),
    )
    stored_scores = values(
        features.intent_scores(lake.features).read(spark),
        "score_date",
        "composite_score",
    )
    assert stored_scores == [
        (date(2026, 6, 1), 0.0),
        (date(2026, 6, 2), 0.125),
        (DAY, 0.0),
    ]
