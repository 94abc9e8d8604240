"""Service-level and cost monitoring for the data lake."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firmlake.jobs.quality import audit_service_levels
from firmlake.operators import monitoring
from firmlake.plans import AS_OF
from firmlake.sources.lake import open_lake
from firmlake.sources.tables import read_table, read_tables

# Feed name -> (table, arrival timestamp column, content column).
FEEDS = {
    "crawl": ("crawl_pages", "fetched_at", "body"),
    "registry": ("registry_lines", "landed_at", "raw_line"),
    "activities": ("activities", "created_at", "raw_payload"),
}


def data_quality_monitoring(
    spark: SparkSession,
    tables: str,
    lake: str | None = None,
    as_of: date = AS_OF,
    run_id: str | None = None,
) -> DataFrame:
    """Compute the five service-level metrics and record them in the audit log; ``run_id`` defaults to ``as_of``."""
    inputs = read_tables(spark, tables, "companies", "activities", "crm_events")
    return audit_service_levels(
        *inputs, open_lake(spark, lake).ops, run_id or as_of.isoformat()
    ).drop("run_id")


def activity_freshness(spark: SparkSession, tables: str) -> DataFrame:
    """Report activity ingestion latency per day and type against the 60-minute target."""
    return monitoring.measure_daily_freshness(read_table(spark, tables, "activities"))


def approx_freshness(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate ingestion latency percentiles per activity type over all history, cheaply enough to run hourly."""
    return monitoring.estimate_freshness(read_table(spark, tables, "activities"))


def approx_signal_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the distinct company count for each signal type, per month and overall."""
    return monitoring.estimate_coverage(read_table(spark, tables, "activities"))


def crm_sync_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report how often lead enrichment met the five-minute latency target, per tenant."""
    return monitoring.measure_sync_timeliness(read_table(spark, tables, "crm_events"))


def master_completeness(spark: SparkSession, tables: str) -> DataFrame:
    """Report company master fill rates per field and prefecture against the completeness target."""
    return monitoring.measure_field_completeness(read_table(spark, tables, "companies"))


def feed_volume_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report each feed's daily ingestion volume and bytes of duplicate content, for cost attribution."""
    return monitoring.measure_feed_volumes(
        {
            feed: read_table(spark, tables, table).select(*columns)
            for feed, (table, *columns) in FEEDS.items()
        }
    )
