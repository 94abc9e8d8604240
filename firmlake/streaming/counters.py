"""Streaming jobs that compute exact counts per time window, even with late or duplicate rows.

A watermark would drop late rows, and without one Spark would keep every id in state indefinitely. Instead, rows
are deduplicated into a narrow ledger table sorted by window, and each batch reaggregates only the affected days.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, trunc
from pyspark.sql.streaming import StreamingQuery

from firmlake.frames import collect_distinct_dates
from firmlake.functions.rules import MIN_PASS_RATE
from firmlake.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    elapsed_micros,
    is_in_dates,
    truncate_to_period,
    utc_day,
)
from firmlake.operators.headcounts import growth
from firmlake.operators.intent import SIGNAL_TYPES, with_scores, with_summed_signals
from firmlake.operators.skew import prefilter_for_join
from firmlake.operators.validation import is_valid, pass_rate_columns
from firmlake.sources import tables
from firmlake.sources.files import checkpoint_dataframe, materialized
from firmlake.sources.lake import Dataset, KeyedTable, Lake
from firmlake.streaming.feed import Feed

SIGNAL_WINDOW = 15 * MICROS_PER_MINUTE
PASS_RATES = "source string, hour_start timestamp, total bigint, passed bigint, pass_rate double, breached boolean"
LIVE_SCORES = """
    company_id string, score_date date, hiring_intent double, growth_intent double, funding_intent double,
    composite_score double"""


def window_counts(gold_path: str) -> KeyedTable:
    """Return the table of total and late signal counts per type and 15-minute event-time window."""
    schema = "window_start timestamp, activity_type string, signals bigint, late_signals bigint"
    return KeyedTable(
        f"{gold_path}/signal_counts", schema, ("window_start", "activity_type")
    )


def hourly_pass_rates(ops_path: str) -> KeyedTable:
    """Return the table of company record pass rates per source and ingestion hour."""
    return KeyedTable(
        f"{ops_path}/quality/hourly_pass_rates", PASS_RATES, ("source", "hour_start")
    )


def pass_rate_alerts(ops_path: str) -> KeyedTable:
    """Return the table of hours whose pass rate is currently below the threshold."""
    return KeyedTable(
        f"{ops_path}/quality/pass_rate_alerts", PASS_RATES, ("source", "hour_start")
    )


def daily_signals(features_path: str) -> KeyedTable:
    """Return the table of signal counts per company, type and day, from which any date can be scored."""
    schema = "company_id string, activity_type string, dt date, signals bigint"
    return KeyedTable(
        f"{features_path}/daily_signals", schema, ("company_id", "activity_type", "dt")
    )


def live_scores(features_path: str, score_date: date) -> KeyedTable:
    """Return the table of intent scores for ``score_date``, based on the activities received so far."""
    return KeyedTable(
        f"{features_path}/live_intent_scores/{score_date}", LIVE_SCORES, ("company_id",)
    )


def count_signals(spark: SparkSession, feed: Feed, lake: Lake) -> StreamingQuery:
    """Start a query that updates ``window_counts`` from a feed of activities."""
    events = (
        feed.read(spark, tables.ACTIVITIES)
        .dropna(subset=["activity_type", "activity_date"])
        .select(
            "activity_id",
            "activity_type",
            truncate_to_period(col("activity_date"), SIGNAL_WINDOW).alias(
                "window_start"
            ),
            (elapsed_micros("activity_date", "created_at") >= SIGNAL_WINDOW).alias(
                "late"
            ),
        )
    )

    def update_counts(affected_df: DataFrame, _batch_df: DataFrame) -> None:
        aggregations = [
            count("*").alias("signals"),
            count_if("late").alias("late_signals"),
        ]
        window_counts(lake.gold).upsert(
            affected_df.groupBy("window_start", "activity_type").agg(*aggregations)
        )

    return _start_windowed_aggregation(
        feed,
        events,
        "activity_id",
        "window_start",
        update_counts,
        lake,
        "signal_counts",
    )


def monitor_pass_rates(
    spark: SparkSession, feed: Feed, lake: Lake, min_pass_rate: float = MIN_PASS_RATE
) -> StreamingQuery:
    """Start a query that updates ``hourly_pass_rates`` and ``pass_rate_alerts`` from a feed of company records.

    Late records can raise an hour's pass rate back above the threshold, which clears its alert.
    """
    hour_start = truncate_to_period(col("ingested_at"), MICROS_PER_HOUR).alias(
        "hour_start"
    )
    events = feed.read(spark, tables.COMPANY_RECORDS).select(
        "record_id", "source", hour_start, is_valid().alias("valid")
    )
    alerts_table = pass_rate_alerts(lake.ops)

    def update_pass_rates(affected_df: DataFrame, _batch_df: DataFrame) -> None:
        rates = affected_df.groupBy(*alerts_table.key).agg(
            *pass_rate_columns(col("valid"), min_pass_rate)
        )
        rates = checkpoint_dataframe(
            rates.withColumn("breached", ~col("ok")).drop("ok")
        )
        hourly_pass_rates(lake.ops).upsert(rates)
        unaffected_alerts = alerts_table.read(spark).join(
            rates, list(alerts_table.key), "left_anti"
        )
        alerts_table.replace(unaffected_alerts.unionByName(rates.filter("breached")))

    return _start_windowed_aggregation(
        feed, events, "record_id", "hour_start", update_pass_rates, lake, "pass_rates"
    )


def score_continuously(
    feed: Feed,
    companies: DataFrame,
    headcounts: DataFrame,
    lake: Lake,
    score_date: date,
) -> StreamingQuery:
    """Start a query that updates ``live_scores`` for ``score_date`` from a feed of activities.

    All dates share one checkpoint and the ``daily_signals`` table, so a new date starts from the existing counts
    and reads only new files. Run one date at a time.
    """
    spark = companies.sparkSession
    counts_table = daily_signals(lake.features)
    scores_table = live_scores(lake.features, score_date)
    growth_df = materialized(
        growth(
            companies.select("company_id", lit(score_date).alias("score_date")),
            headcounts,
            score_date,
        )
    )
    scores_table.replace(
        with_scores(
            with_summed_signals(growth_df, counts_table.read(spark), score_date)
        )
    )
    signals = feed.read(spark, tables.ACTIVITIES).filter(
        col("activity_type").isin(*SIGNAL_TYPES)
    )
    events = signals.select(
        "activity_id", "company_id", "activity_type", "activity_date"
    ).dropna()

    def update_scores(affected_df: DataFrame, batch_df: DataFrame) -> None:
        affected_ids = materialized(batch_df.select("company_id").distinct())
        grouped_signals = prefilter_for_join(
            affected_ids, affected_df, ["company_id"]
        ).groupBy(*counts_table.key)
        counts_table.upsert(grouped_signals.agg(count("*").alias("signals")))
        affected_growth, affected_counts = (
            df.join(affected_ids, "company_id", "left_semi")
            for df in (growth_df, counts_table.read(spark))
        )
        scores_table.upsert(
            with_scores(
                with_summed_signals(affected_growth, affected_counts, score_date)
            )
        )

    return _start_windowed_aggregation(
        feed,
        events,
        "activity_id",
        "activity_date",
        update_scores,
        lake,
        "intent_signals",
    )


def _start_windowed_aggregation(
    feed: Feed,
    events: DataFrame,
    id_col: str,
    time_col: str,
    update_aggregates: Callable[[DataFrame, DataFrame], None],
    lake: Lake,
    job_name: str,
) -> StreamingQuery:
    """Append new rows to the ledger, then call ``update_aggregates`` with the affected days' rows and the batch."""
    dated_events = events.withColumn("dt", utc_day(col(time_col))).withColumn(
        "month", trunc("dt", "month")
    )
    ledger = Dataset(
        f"{lake.ops}/ledgers/{job_name}",
        dated_events.schema.toDDL(),
        ("month",),
        sort_by=("dt",),
        gather=False,
    )

    def process_batch(batch_df: DataFrame) -> None:
        affected_dates = collect_distinct_dates(batch_df, "dt")
        date_filter = is_in_dates("dt", affected_dates)
        ledger.append_new(batch_df.distinct(), [id_col], among=date_filter)
        update_aggregates(
            ledger.read(
                batch_df.sparkSession, {day.replace(day=1) for day in affected_dates}
            ).filter(date_filter),
            batch_df,
        )

    return feed.start(dated_events, process_batch, f"{lake.checkpoints}/{job_name}")
