"""Match customer-entered CRM leads to companies and build the enrichment payloads to write back."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    struct,
    when,
)

from firmlake.functions.json_values import to_json_object
from firmlake.functions.names import build_name_key, number_key
from firmlake.functions.segments import size_segment
from firmlake.functions.text import is_non_empty
from firmlake.functions.urls import host_of
from firmlake.operators.ordering import top_per_key
from firmlake.operators.similarity import NameIndex
from firmlake.operators.skew import prefilter_for_join, salted_join
from firmlake.sources.files import materialized

MATCH_SIMILARITY = 0.5
# Raw lead fields used for matching, and the attributes returned from the company master.
LEAD_INPUT_FIELDS = ("company_name", "corporate_number", "prefecture_code")
COMPANY_ATTRIBUTES = (
    "company_name",
    "corporate_number",
    "industry_code",
    "employee_count",
)


def lead_events(crm_events: DataFrame) -> DataFrame:
    """Filter webhook events to leads and rename ``object_id`` to ``lead_id``."""
    return crm_events.filter(col("object_type") == "lead").withColumnRenamed(
        "object_id", "lead_id"
    )


def get_latest_leads(crm_events: DataFrame) -> DataFrame:
    """Return the latest event for each lead."""
    return top_per_key(
        lead_events(crm_events),
        ["tenant_id", "lead_id"],
        [desc("occurred_at"), desc("event_id")],
    )


class LeadMatcher:
    """Matches leads by corporate number, falling back to fuzzy name matching within the prefecture.

    Company names are indexed once, so a stream can reuse one matcher across micro-batches. Ties are broken by
    lowest ``precedence``, then lowest company id.
    """

    def __init__(
        self,
        companies: DataFrame,
        threshold: float = MATCH_SIMILARITY,
        precedence: Column | None = None,
    ):
        self._ranked = precedence is not None
        sort_key = (
            struct(precedence.alias("precedence"), "company_id")
            if self._ranked
            else col("company_id")
        )
        self._numbers = (
            companies.filter(col("corporate_number").isNotNull())
            .groupBy(col("corporate_number").alias("number"))
            .agg(F.min(sort_key).alias("by_number"))
        )
        names = companies.select(
            "prefecture_code", build_name_key(col("company_name")), sort_key
        )
        self._names = NameIndex(names.toDF("block", "name", "id").dropna(), threshold)

    def match(self, leads: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the ``keep`` columns, ``match_type``, ``company_id`` and ``similarity`` for each ``event_id``.

        Names are deduplicated before the search, so each is looked up only once.
        """
        keyed = leads.select(
            "event_id",
            *keep,
            number_key(col("corporate_number")).alias("number"),
            col("prefecture_code").alias("block"),
            build_name_key(col("company_name")).alias("name"),
        )
        keyed = materialized(keyed.distinct())
        number_lookup = prefilter_for_join(keyed, self._numbers, ["number"])
        joined = materialized(
            salted_join(keyed, number_lookup, ["number"], ["event_id"])
        )
        has_number_match = col("by_number").isNotNull()
        has_name_match = col("id").isNotNull()

        best_match = coalesce("by_number", "id")
        name_matches = self._names.best_matches(
            joined.filter(~has_number_match).select("block", "name").dropna().distinct()
        )
        return salted_join(
            joined, name_matches, ["name", "block"], ["event_id"]
        ).select(
            "event_id",
            *keep,
            when(has_number_match, "number")
            .when(has_name_match, "name")
            .otherwise("none")
            .alias("match_type"),
            (best_match["company_id"] if self._ranked else best_match).alias(
                "company_id"
            ),
            when(has_number_match, 1.0)
            .otherwise(col("similarity"))
            .alias("similarity"),
        )


def attach_company(matches: DataFrame, attributes: DataFrame) -> DataFrame:
    """Left join ``attributes``, one row per company, to the leads. Unmatched leads get nulls."""
    matches = materialized(matches)
    return salted_join(
        matches,
        prefilter_for_join(matches, attributes, ["company_id"]),
        ["company_id"],
        ["event_id"],
    )


def build_lead_enrichments(
    crm_events: DataFrame, companies: DataFrame, scored: DataFrame
) -> DataFrame:
    """Return the company attributes and score for each matched lead, as columns and as a JSON ``payload``."""
    matches = LeadMatcher(companies).match(
        get_latest_leads(crm_events), keep=["tenant_id", "lead_id"]
    )
    segment = size_segment(col("employee_count")).alias("size_segment")
    attributes = scored.select(
        "company_id", *COMPANY_ATTRIBUTES, segment, "composite_score"
    )
    return attach_company(
        matches.filter(col("company_id").isNotNull()), attributes
    ).withColumns(
        {
            "needs_review": col("match_type") == "name",
            "payload": to_json_object(*attributes.columns),
        }
    )


def find_hosts_to_crawl(
    crm_events: DataFrame, companies: DataFrame, pages: DataFrame
) -> DataFrame:
    """Return the web hosts of unmatched leads, with request statistics and the last fetch time, if any."""
    matches = LeadMatcher(companies).match(
        lead_events(crm_events), keep=["tenant_id", "occurred_at", "website_url"]
    )
    request_stats = (
        matches.filter(col("match_type") == "none")
        .withColumn("host", host_of(col("website_url")))
        .filter(is_non_empty(col("host")))
        .groupBy("host")
        .agg(
            count("*").alias("requests"),
            count_distinct("tenant_id").alias("tenants"),
            F.min("occurred_at").alias("first_requested_at"),
        )
    )
    last_fetches = pages.groupBy(host_of(col("url")).alias("host")).agg(
        F.max("fetched_at").alias("last_fetched_at")
    )
    return request_stats.join(last_fetches, "host", "left")
