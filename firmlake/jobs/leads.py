"""Route leads to the CRM, review queue or crawl queue, and rematch them when the company dimension changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from firmlake.jobs.companies import company_dimension
from firmlake.jobs.delivery import DeliveryChannel
from firmlake.operators.dimension import row_key
from firmlake.operators.leads import COMPANY_ATTRIBUTES, LeadMatcher, attach_company
from firmlake.sources.files import materialized
from firmlake.sources.lake import Dataset, KeyedTable, Lake

LEAD_KEY = ("tenant_id", "lead_id")
LEAD_EVENT_SCHEMA = "tenant_id bigint, lead_id bigint, event_id bigint"
LEAD_STATES_SCHEMA = f"""
    {LEAD_EVENT_SCHEMA}, match_type string, company_id string, action string, company_name string,
    corporate_number string, industry_code string, employee_count int"""
# Queues retain each event's original user input and its event date.
USER_INPUT_COLUMN_MAP = {
    "typed_name": "company_name",
    "typed_number": "corporate_number",
}
QUEUE_COLUMNS = (*USER_INPUT_COLUMN_MAP, "prefecture_code", "website_url", "dt")
QUEUE_SCHEMA = f"{LEAD_EVENT_SCHEMA}, typed_name string, typed_number string, prefecture_code string, website_url string, dt date"


def lead_states(silver: str) -> KeyedTable:
    """Return the table holding the routing result of each lead's latest event."""
    return KeyedTable(f"{silver}/crm_leads", LEAD_STATES_SCHEMA, LEAD_KEY)


def review_queue(ops: str) -> Dataset:
    """Return the queue of lead events that matched by name only and need manual review."""
    schema = (
        f"{QUEUE_SCHEMA}, company_id string, company_name string, similarity double"
    )
    return Dataset(f"{ops}/queues/lead_review", schema, ("dt",))


def crawl_queue(ops: str) -> Dataset:
    """Return the queue of unmatched lead events for the crawler to process."""
    return Dataset(f"{ops}/queues/lead_crawl", QUEUE_SCHEMA, ("dt",))


def route_leads(
    leads: DataFrame,
    matcher: LeadMatcher,
    companies: DataFrame,
    crm: DeliveryChannel,
    lake: Lake,
) -> DataFrame:
    """Match lead events, push or enqueue each once, upsert the lead states and return the routing decisions.

    ``leads`` must have a ``dt`` column. ``companies`` provides the attributes to push and any extra output columns.
    """
    leads_with_input = leads.withColumns(
        {alias: col(source) for alias, source in USER_INPUT_COLUMN_MAP.items()}
    )
    matches = matcher.match(leads_with_input, keep=[*LEAD_KEY, *QUEUE_COLUMNS])
    decisions = materialized(
        attach_company(matches, companies).withColumn(
            "action", _action_for_match_type()
        )
    )
    to_push = decisions.filter(col("action") == "push")
    crm.deliver(
        to_push.select("event_id", *LEAD_KEY, "company_id", *COMPANY_ATTRIBUTES, "dt"),
        "event_id",
        day="dt",
    )
    for action, (queue, key_columns) in _get_queues_by_action(lake).items():
        queue.recover(leads.sparkSession)
        queue.append_new(decisions.filter(col("action") == action), key_columns)
    lead_states(lake.silver).upsert(decisions)
    return decisions


def rematch_leads(spark: SparkSession, crm: DeliveryChannel, lake: Lake) -> DataFrame:
    """Reroute queued leads against the stored dimension and return the decisions with their ``previous_action``.

    A lead is added to its new queue before being removed from the old one, so an interrupted run loses no leads.
    Entries superseded by a later event for the same lead are also removed.
    """
    states = lead_states(lake.silver)
    queues = _get_queues_by_action(lake)
    queue_dfs = []
    for action, (queue, _) in queues.items():
        queue.recover(spark)
        queue_dfs.append(
            queue.read(spark).select(
                "event_id", *LEAD_KEY, *QUEUE_COLUMNS, lit(action).alias("action")
            )
        )
    current = DataFrame.union(*queue_dfs).join(
        states.read(spark), ["event_id", "action"], "left_semi"
    )
    pending = materialized(
        current.distinct().withColumnsRenamed(
            {**USER_INPUT_COLUMN_MAP, "action": "previous_action"}
        )
    )

    required_columns = [
        "company_id",
        *COMPANY_ATTRIBUTES,
        "prefecture_code",
        "last_action",
    ]
    dimension = materialized(
        company_dimension(lake.gold).read(spark).select(*required_columns)
    ).withColumn("row_key", row_key())
    existing_first = struct(col("last_action") == "inserted", "row_key")
    companies = dimension.select(
        "company_id",
        *COMPANY_ATTRIBUTES,
        col("last_action").alias("company_action"),
        "row_key",
    )
    decisions = route_leads(
        pending, LeadMatcher(dimension, precedence=existing_first), companies, crm, lake
    )
    for action, (queue, key_columns) in queues.items():
        # Every pending lead was just rerouted, so there is no need to merge the stored states again.
        still_queued = decisions.filter(col("action") == action)
        queue.remove(
            materialized(
                queue.read(spark).join(still_queued, key_columns, "left_anti")
            ),
            key_columns,
        )
    return decisions.join(pending.select("event_id", "previous_action"), "event_id")


def _get_queues_by_action(lake: Lake) -> dict[str, tuple[Dataset, list[str]]]:
    """Map each queued action to its queue dataset and key columns."""
    return {
        "review": (review_queue(lake.ops), ["event_id", "company_id", "company_name"]),
        "crawl": (crawl_queue(lake.ops), ["event_id"]),
    }


def _action_for_match_type() -> Column:
    match_type = col("match_type")
    return (
        when(match_type == "number", "push")
        .when(match_type == "name", "review")
        .otherwise("crawl")
    )
