"""Maintain the lake's CRM tables: deals and the enrichment outbox."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, trunc

from firmlake.functions.times import utc_day
from firmlake.operators.deals import (
    DEAL_KEY,
    extract_deal_events,
    aggregate_deal_events,
)
from firmlake.operators.leads import build_lead_enrichments
from firmlake.operators.skew import lookup_join
from firmlake.sources.lake import Dataset, KeyedTable

DEAL_EVENTS_SCHEMA = """
    event_id bigint, tenant_id bigint, deal_id bigint, crm string, occurred_at timestamp, account_id string,
    stage string, amount_jpy bigint, month date"""
DEALS_SCHEMA = """
    tenant_id bigint, deal_id bigint, account_id string, company_id string, stage string, outcome string,
    amount_jpy bigint, opened_at timestamp, closed_at timestamp, event_count bigint"""
OUTBOX_SCHEMA = """
    tenant_id bigint, lead_id bigint, company_id string, needs_review boolean, company_name string,
    corporate_number string, industry_code string, employee_count int, size_segment string,
    composite_score double, payload string, dt date"""


def deal_event_log(silver: str) -> Dataset:
    """Return the deduplicated log of all deal events, partitioned by event month."""
    return Dataset(
        f"{silver}/crm_deal_events", DEAL_EVENTS_SCHEMA, ("month",), gather=False
    )


def stored_deals(silver: str) -> KeyedTable:
    """Return the table holding the current state of each deal."""
    return KeyedTable(f"{silver}/crm_deals", DEALS_SCHEMA, DEAL_KEY)


def enrichment_outbox(ops: str) -> Dataset:
    """Return the outbox of lead enrichments for bulk delivery to CRMs, partitioned by date."""
    return Dataset(f"{ops}/outbox/lead_enrichment", OUTBOX_SCHEMA, ("dt",))


def merge_deals(crm_events: DataFrame, companies: DataFrame, silver: str) -> None:
    """Log new deal events and recompute affected deals from their full history, so late events apply in order."""
    spark = crm_events.sparkSession
    event_log = deal_event_log(silver)
    deals = stored_deals(silver)
    incoming = extract_deal_events(crm_events).withColumn(
        "month", trunc(utc_day(col("occurred_at")), "month")
    )
    event_log.append_new(incoming, ["event_id"])
    history = event_log.read(spark)
    if deals.exists(spark):
        history = lookup_join(
            history,
            incoming.select(*DEAL_KEY).distinct(),
            DEAL_KEY,
            ["event_id"],
            "left_semi",
        )
    deals.upsert(aggregate_deal_events(history, companies))


def write_enrichment_outbox(
    crm_events: DataFrame, companies: DataFrame, scores: DataFrame, ops: str, day: date
) -> None:
    """Overwrite the outbox partition for ``day`` with the enrichments for all matched leads."""
    enrichments = build_lead_enrichments(crm_events, companies, scores)
    enrichment_outbox(ops).replace_days(enrichments.withColumn("dt", lit(day)), [day])
