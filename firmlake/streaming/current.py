"""Streaming jobs that maintain the latest row per key for resolved companies and company signals.

A streaming aggregation holds each key's value in Spark's state store and emits only the keys updated by a
batch, so the work per batch scales with the batch size rather than the table size.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from firmlake.functions.times import utc_today
from firmlake.jobs.signals import activity_facts
from firmlake.operators.activities import DELTA_STRENGTH, is_fresh
from firmlake.operators.resolution import ENTITY_KEY_TYPE, entity_key, recency_key
from firmlake.sources import tables
from firmlake.sources.lake import KeyedTable, Lake
from firmlake.streaming.feed import Feed

CURRENT_SIGNALS = """
    company_id string, activity_type string, activity_id string, activity_date timestamp, title string,
    is_delta boolean, signal_strength double"""


def live_companies(gold_path: str) -> KeyedTable:
    """Return the table of each entity's latest record and first ingestion time."""
    schema = f"entity {ENTITY_KEY_TYPE}, {tables.COMPANY_RECORDS}, first_ingested_at timestamp"
    return KeyedTable(f"{gold_path}/live_companies", schema, ("entity",))


def current_signals(gold_path: str) -> KeyedTable:
    """Return the table of the latest signal per company and activity type."""
    return KeyedTable(
        f"{gold_path}/current_signals", CURRENT_SIGNALS, ("company_id", "activity_type")
    )


def resolve_continuously(spark: SparkSession, feed: Feed, lake: Lake) -> StreamingQuery:
    """Upsert a feed of company records into ``live_companies``. An older record never overwrites a newer one."""
    records = feed.read(spark, tables.COMPANY_RECORDS)
    latest_records = records.groupBy(entity_key().alias("entity")).agg(
        max_by(struct(*records.columns), recency_key()).alias("record"),
        F.min("ingested_at").alias("first_ingested_at"),
    )
    companies = latest_records.select("entity", "record.*", "first_ingested_at")
    return feed.start(
        companies,
        live_companies(lake.gold).upsert,
        f"{lake.checkpoints}/live_companies",
    )


def track_signals(
    spark: SparkSession, feed: Feed, lake: Lake, as_of: date | None = None
) -> StreamingQuery:
    """Update ``current_signals`` from a feed of activities, and append fresh signals to the fact table.

    Freshness is evaluated relative to ``as_of``, which defaults to the UTC date on which each batch runs.
    """
    activities = feed.read(spark, tables.ACTIVITIES).dropna(
        subset=["company_id", "activity_type", "activity_date"]
    )
    latest_activities = activities.groupBy("company_id", "activity_type").agg(
        max_by(
            struct(*activities.columns), struct("activity_date", "activity_id")
        ).alias("activity")
    )

    def process_batch(batch_df: DataFrame) -> None:
        freshness_filter = is_fresh(as_of or utc_today())
        strength = when(freshness_filter, DELTA_STRENGTH).otherwise(
            coalesce("signal_strength", lit(0.0))
        )
        signals = batch_df.withColumns(
            {"is_delta": freshness_filter, "signal_strength": strength}
        )
        activity_facts(lake.gold).append_new(
            signals.filter(freshness_filter), ["activity_id"], among=freshness_filter
        )
        current_signals(lake.gold).upsert(signals)

    return feed.start(
        latest_activities.select("activity.*"),
        process_batch,
        f"{lake.checkpoints}/current_signals",
    )
