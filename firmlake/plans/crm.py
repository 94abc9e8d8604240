"""Customer CRM integration: leads, accounts, contacts and outbound delivery."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, get_json_object

from firmlake.jobs import changes, contacts
from firmlake.jobs import crm as jobs
from firmlake.jobs.delivery import (
    DeliveryChannel,
    create_outage_simulation_channel,
    create_dry_run_channel,
)
from firmlake.operators import deals, leads
from firmlake.operators.ordering import top_per_key
from firmlake.plans import AS_OF
from firmlake.plans._inputs import publish_gold_feed, load_scored_companies
from firmlake.sources.lake import open_lake
from firmlake.sources.tables import read_table, read_tables


def match_leads(spark: SparkSession, tables: str) -> DataFrame:
    """Match lead events to companies by corporate number, falling back to name similarity within the prefecture."""
    crm_events, companies = read_tables(spark, tables, "crm_events", "companies")
    return leads.LeadMatcher(companies).match(leads.lead_events(crm_events))


def enrich_leads(
    spark: SparkSession, tables: str, lake: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Enrich matched leads with company attributes and intent scores, and write them to the outbox."""
    ops = open_lake(spark, lake).ops
    crm_events, companies = read_tables(spark, tables, "crm_events", "companies")
    jobs.write_enrichment_outbox(
        crm_events, companies, load_scored_companies(spark, tables, as_of), ops, as_of
    )
    return jobs.enrichment_outbox(ops).read(spark, [as_of]).drop("dt")


def on_demand_crawl_queue(spark: SparkSession, tables: str) -> DataFrame:
    """Build a crawl queue from the website hosts of unmatched leads, with request counts per host."""
    return leads.find_hosts_to_crawl(
        *read_tables(spark, tables, "crm_events", "companies", "crawl_pages")
    )


def crm_id_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve every CRM account ID in the webhook events to its matching companies."""
    return deals.resolve_accounts(
        *read_tables(spark, tables, "crm_events", "companies")
    )


def crm_account_refresh(
    spark: SparkSession,
    tables: str,
    lake: str | None = None,
    as_of: date = AS_OF,
    channel: DeliveryChannel | None = None,
) -> DataFrame:
    """Push company changes to every tenant with a linked account and return the latest refresh per account."""
    zones = open_lake(spark, lake)
    channel = channel or create_dry_run_channel(
        f"{zones.ops}/deliveries/account_dry_run"
    )
    publish_gold_feed(spark, tables, zones.gold, as_of)
    changes.refresh_accounts(crm_id_lookup(spark, tables), channel, zones)
    latest = top_per_key(
        changes.account_refreshes(zones.ops).read(spark),
        changes.ACCOUNT_KEY,
        [desc("version")],
    )
    outcomes = channel.outcomes(spark).select(
        "delivery_key", (col("status") == "delivered").alias("delivered")
    )
    return (
        latest.join(outcomes, "delivery_key", "left")
        .fillna({"delivered": False})
        .drop("delivery_key", "version")
    )


def silver_contacts(
    spark: SparkSession, tables: str, lake: str | None = None
) -> DataFrame:
    """Publish department contacts with normalised emails and phone numbers, excluding opt-outs."""
    zones = open_lake(spark, lake)
    contacts.publish_contacts(
        *read_tables(spark, tables, "contacts", "opt_outs"), zones
    )
    return contacts.published_contacts(zones.silver).read(spark)


def deliver_with_retry(
    spark: SparkSession,
    tables: str,
    lake: str | None = None,
    channel: DeliveryChannel | None = None,
) -> DataFrame:
    """Deliver CRM events with retries and return each outcome. The default channel simulates an outage."""
    outcomes = _deliver_events(spark, tables, lake, channel).outcomes(spark)
    return outcomes.select(
        _event_id(), "status", "attempts", "error", "nominal_delay_s", "delay_s"
    )


def dead_letters(
    spark: SparkSession,
    tables: str,
    lake: str | None = None,
    channel: DeliveryChannel | None = None,
) -> DataFrame:
    """Deliver unsent CRM events and return the dead-letter queue with payloads, errors and attempt counts."""
    dlq_df = _deliver_events(spark, tables, lake, channel).dead_letters(spark)
    return dlq_df.select(_event_id(), "payload", "error", "attempts")


def replay_dead_letters(
    spark: SparkSession,
    tables: str,
    lake: str | None = None,
    channel: DeliveryChannel | None = None,
) -> DataFrame:
    """Deliver unsent CRM events, replay the dead-letter queue, and return the outcome of each replayed event."""
    channel = _deliver_events(spark, tables, lake, channel)
    tenant_id = (
        get_json_object("payload", "$.tenant_id").cast("bigint").alias("tenant_id")
    )
    dlq_df = channel.dead_letters(spark).select("delivery_key", tenant_id)
    channel.replay(spark)
    replayed = dlq_df.join(channel.outcomes(spark), "delivery_key")
    return replayed.select(
        _event_id(),
        "tenant_id",
        "status",
        col("attempts").alias("total_attempts"),
        "error",
    )


def _deliver_events(
    spark: SparkSession, tables: str, lake: str | None, channel: DeliveryChannel | None
) -> DeliveryChannel:
    channel = channel or create_outage_simulation_channel(
        f"{open_lake(spark, lake).ops}/deliveries/event_drill"
    )
    channel.deliver(read_table(spark, tables, "crm_events"), "event_id")
    return channel


def _event_id() -> Column:
    return col("delivery_key").cast("bigint").alias("event_id")
