"""Streaming jobs for customer-supplied data: CRM webhooks and opt-out requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from firmlake.functions.times import utc_day
from firmlake.jobs.contacts import ContactPurge
from firmlake.jobs.delivery import DeliveryChannel
from firmlake.jobs.leads import LEAD_KEY, route_leads
from firmlake.operators.leads import (
    COMPANY_ATTRIBUTES,
    LEAD_INPUT_FIELDS,
    LeadMatcher,
    lead_events,
)
from firmlake.sources import tables
from firmlake.sources.lake import Dataset, Lake
from firmlake.streaming.feed import Feed


def landed_webhooks(bronze_path: str) -> Dataset:
    """Return the dataset of deduplicated CRM webhooks, partitioned by date received."""
    return Dataset(
        f"{bronze_path}/crm/webhooks",
        f"{tables.CRM_EVENTS}, dt date",
        ("dt",),
        format="json",
    )


def land_webhooks(spark: SparkSession, feed: Feed, lake: Lake) -> StreamingQuery:
    """Ingest a feed of CRM events into bronze. Deduplication checks only the date partitions in each batch."""
    events = feed.read(spark, tables.CRM_EVENTS).withColumn(
        "dt", utc_day(col("received_at"))
    )

    def process_batch(batch_df: DataFrame) -> None:
        landed_webhooks(lake.bronze).append_new(batch_df.distinct(), ["event_id"])

    return feed.start(events, process_batch, f"{lake.checkpoints}/webhooks")


def sync_leads(
    feed: Feed, companies: DataFrame, crm: DeliveryChannel, lake: Lake
) -> StreamingQuery:
    """Match each lead's latest event as it arrives, then push the company to the CRM or queue the lead.

    The company master is read at startup; restart the job to match against a newer version.
    """
    spark = companies.sparkSession
    matcher = LeadMatcher(companies)
    attributes = companies.select("company_id", *COMPANY_ATTRIBUTES)
    latest_event = F.max(
        struct("occurred_at", "event_id", *LEAD_INPUT_FIELDS, "website_url")
    ).alias("event")
    leads = (
        lead_events(feed.read(spark, tables.CRM_EVENTS))
        .groupBy(*LEAD_KEY)
        .agg(latest_event)
    )
    latest_leads = leads.select(*LEAD_KEY, "event.*").withColumn(
        "dt", utc_day(col("occurred_at"))
    )

    def process_batch(batch_df: DataFrame) -> None:
        route_leads(batch_df, matcher, attributes, crm, lake)

    return feed.start(latest_leads, process_batch, f"{lake.checkpoints}/lead_sync")


def purge_opt_outs(
    spark: SparkSession, feed: Feed, lake: Lake, secret: str | None = None
) -> StreamingQuery:
    """Delete published contacts as opt-out requests arrive. See ``ContactPurge`` for ``secret``.

    Addresses are hashed on read, so a staged batch left behind by a killed job contains no plaintext addresses.
    """
    purge = ContactPurge(spark, lake, secret)
    return feed.start(
        purge.seal(feed.read(spark, tables.OPT_OUTS)),
        purge.apply_sealed,
        f"{lake.checkpoints}/opt_outs",
    )


def replay_opt_outs(
    spark: SparkSession, path: str, lake: Lake, secret: str | None = None
) -> StreamingQuery:
    """Apply opt-outs from a stored table, as in ``purge_opt_outs``. Addresses are hashed in any staging copy."""
    purge = ContactPurge(spark, lake, secret)
    staging_path = f"{lake.ops}/replays/sealed_opt_outs"
    feed = Feed.replaying(
        spark, path, tables.OPT_OUTS, staging_path, stage_as=purge.seal
    )
    requests = feed.read(spark, tables.OPT_OUTS)
    hashed_requests = requests if feed.path == staging_path else purge.seal(requests)
    return feed.start(
        hashed_requests, purge.apply_sealed, f"{lake.checkpoints}/opt_out_replay"
    )
