"""Streaming job entry points. Each runs until all available input has been processed.

``feed`` is the landing directory to read. If omitted, the input table is replayed in several micro-batches.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firmlake.functions.times import start_of_next_day
from firmlake.jobs.companies import merge_into_dimension
from firmlake.jobs.contacts import (
    contact_removals,
    get_contacts_version,
    publish_contacts,
)
from firmlake.jobs.delivery import DeliveryChannel, create_outage_simulation_channel
from firmlake.jobs.leads import lead_states, rematch_leads
from firmlake.plans import AS_OF
from firmlake.sources.lake import Lake, open_lake
from firmlake.sources.tables import SCHEMAS, read_table, read_tables, table_path
from firmlake.streaming import counters, crm, current
from firmlake.streaming.feed import Feed


def stream_webhook_landing(
    spark: SparkSession, tables: str, lake: str | None = None, feed: Feed | None = None
) -> DataFrame:
    """Ingest CRM webhooks into bronze, writing each event exactly once across restarts."""
    zones = open_lake(spark, lake)
    crm.land_webhooks(
        spark, feed or _create_replay_feed(spark, tables, "crm_events", zones), zones
    ).awaitTermination()
    webhooks_df = crm.landed_webhooks(zones.bronze).read(spark)
    envelope_cols = [
        "tenant_id",
        "crm",
        "object_type",
        "object_id",
        "occurred_at",
        "received_at",
    ]
    return webhooks_df.select(
        "event_id", "dt", *envelope_cols, "company_name", "stage", "amount_jpy"
    )


def crm_enrichment_sync(
    spark: SparkSession,
    tables: str,
    lake: str | None = None,
    feed: Feed | None = None,
    channel: DeliveryChannel | None = None,
) -> DataFrame:
    """Match incoming leads to companies, then push attributes to ``channel``, queue a review or request a crawl."""
    zones = open_lake(spark, lake)
    feed = feed or _create_replay_feed(spark, tables, "crm_events", zones)
    channel = channel or create_outage_simulation_channel(
        f"{zones.ops}/deliveries/lead_drill"
    )
    crm.sync_leads(
        feed, read_table(spark, tables, "companies"), channel, zones
    ).awaitTermination()
    return lead_states(zones.silver).read(spark)


def rematch_queued_leads(
    spark: SparkSession,
    tables: str,
    lake: str | None = None,
    feed: Feed | None = None,
    as_of: date = AS_OF,
    channel: DeliveryChannel | None = None,
) -> DataFrame:
    """Update the company dimension, rematch queued leads, and push those that now match on corporate number.

    Runs ``crm_enrichment_sync`` on pending events first so that the queues are complete.
    """
    zones = open_lake(spark, lake)
    channel = channel or create_outage_simulation_channel(
        f"{zones.ops}/deliveries/lead_drill"
    )
    crm_enrichment_sync(spark, tables, zones.root, feed, channel)
    merge_into_dimension(
        *read_tables(spark, tables, "companies", "company_records"),
        zones.gold,
        start_of_next_day(as_of),
    )
    match_cols = ["previous_action", "action", "match_type", "similarity"]
    company_cols = ["company_action", "row_key", "company_id", "company_name"]
    return rematch_leads(spark, channel, zones).select(
        "tenant_id", "lead_id", "event_id", *match_cols, *company_cols
    )


def stream_opt_outs(
    spark: SparkSession, tables: str, lake: str | None = None, feed: Feed | None = None
) -> DataFrame:
    """Purge published contacts as opt-out requests arrive and return the compliance audit log of removals."""
    zones = open_lake(spark, lake)
    if not get_contacts_version(spark, zones):
        publish_contacts(read_table(spark, tables, "contacts"), None, zones)
    if feed:
        crm.purge_opt_outs(spark, feed, zones).awaitTermination()
    else:
        crm.replay_opt_outs(
            spark, table_path(tables, "opt_outs"), zones
        ).awaitTermination()
    return contact_removals(zones.ops).read(spark)


def stream_entity_resolution(
    spark: SparkSession, tables: str, lake: str | None = None, feed: Feed | None = None
) -> DataFrame:
    """Incrementally update the resolved company table as records arrive."""
    zones = open_lake(spark, lake)
    feed = feed or _create_replay_feed(spark, tables, "company_records", zones)
    current.resolve_continuously(spark, feed, zones).awaitTermination()
    attribute_cols = [
        "corporate_number",
        "company_name",
        "prefecture_code",
        "employee_count",
        "updated_at",
    ]
    return (
        current.live_companies(zones.gold)
        .read(spark)
        .select("record_id", *attribute_cols, "first_ingested_at")
    )


def activity_signal_detection(
    spark: SparkSession,
    tables: str,
    lake: str | None = None,
    feed: Feed | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Track the latest signal per company and activity type, adding recent signals to the fact table."""
    zones = open_lake(spark, lake)
    current.track_signals(
        spark,
        feed or _create_replay_feed(spark, tables, "activities", zones),
        zones,
        as_of,
    ).awaitTermination()
    return current.current_signals(zones.gold).read(spark)


def stream_intent_scores(
    spark: SparkSession,
    tables: str,
    lake: str | None = None,
    feed: Feed | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Update each company's intent score as new activities arrive."""
    zones = open_lake(spark, lake)
    feed = feed or _create_replay_feed(spark, tables, "activities", zones)
    companies_df, headcounts_df = read_tables(spark, tables, "companies", "headcounts")
    counters.score_continuously(
        feed, companies_df, headcounts_df, zones, as_of
    ).awaitTermination()
    return counters.live_scores(zones.features, as_of).read(spark)


def stream_signal_counts(
    spark: SparkSession, tables: str, lake: str | None = None, feed: Feed | None = None
) -> DataFrame:
    """Count signals per type in 15-minute tumbling windows, updating counts when late data arrives."""
    zones = open_lake(spark, lake)
    counters.count_signals(
        spark, feed or _create_replay_feed(spark, tables, "activities", zones), zones
    ).awaitTermination()
    return counters.window_counts(zones.gold).read(spark)


def stream_quality_monitor(
    spark: SparkSession, tables: str, lake: str | None = None, feed: Feed | None = None
) -> DataFrame:
    """Monitor the hourly validation pass rate of company records per source and flag threshold breaches."""
    zones = open_lake(spark, lake)
    feed = feed or _create_replay_feed(spark, tables, "company_records", zones)
    counters.monitor_pass_rates(spark, feed, zones).awaitTermination()
    return counters.hourly_pass_rates(zones.ops).read(spark)


def _create_replay_feed(
    spark: SparkSession, tables: str, table_name: str, zones: Lake
) -> Feed:
    return Feed.replaying(
        spark,
        table_path(tables, table_name),
        SCHEMAS[table_name],
        f"{zones.ops}/replays/{table_name}",
    )
