"""Company research for sales teams and language models: profiles, summaries, openers and lead ratings.

Spark assembles the model inputs, filters out invalid text and validates the responses. The caller supplies
the model as a ``TextGenerator``; ``functions.templates`` provides generators that need no model.
"""

from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count_distinct,
    count_if,
    get,
    lit,
    sha2,
    struct,
    when,
)

from firmlake.functions.json_values import (
    get_integer_member,
    parse_json_object,
    get_string_member,
)
from firmlake.functions.language import (
    is_garbled,
    passes_language_check,
    language_errors,
)
from firmlake.functions.names import number_key
from firmlake.functions.text import empty_to_null, is_non_empty, normalize_nfkc, strip
from firmlake.operators.activities import headlines, is_known_type
from firmlake.operators.deals import is_lost, is_won
from firmlake.operators.headcounts import growth
from firmlake.operators.intent import SIGNAL_TYPES, SIGNAL_WINDOWS, with_signal_counts
from firmlake.operators.leads import LeadMatcher, get_latest_leads
from firmlake.operators.skew import prefilter_for_join, salted_join
from firmlake.sources.files import checkpoint_dataframe, materialized

# Maps a struct column of facts to a text column, e.g. a pandas UDF that calls a language model.
TextGenerator = Callable[[Column], Column]

SUMMARY_TTL = timedelta(days=30)
# Signals older than this are too stale to cite in a sales opener.
OPENER_WINDOW = timedelta(days=30)
# Maps each count column in the research profile to its activity type.
PROFILE_SIGNAL_COUNTS = {
    "job_postings": "job_posting",
    "news_items": "news",
    "funding_events": "funding",
    "ir_filings": "ir_filing",
}


def build_research_profiles(
    companies: DataFrame,
    activities: DataFrame,
    headcounts: DataFrame,
    summaries: DataFrame,
    as_of: date,
    now: datetime,
) -> DataFrame:
    """Build a profile per company with signal counts, latest news, headcount growth and any unexpired summary."""
    past_activities = activities.where(is_known_type() & (col("activity_date") < now))
    counts = [
        count_if(col("activity_type") == activity_type).alias(name)
        for name, activity_type in PROFILE_SIGNAL_COUNTS.items()
    ]
    totals = (
        past_activities.select(
            "activity_id", "company_id", "activity_type", "activity_date"
        )
        .distinct()
        .groupBy("company_id")
        .agg(*counts, F.max("activity_date").alias("last_activity_at"))
    )
    unexpired_summaries = summaries.where(
        col("expires_at").isNull() | (col("expires_at") > now)
    )
    return (
        _with_headlines(
            growth(companies, headcounts, as_of), headlines(activities, now, ["news"])
        )
        .join(totals, "company_id", "left")
        .join(unexpired_summaries, "company_id", "left")
        .fillna(0, list(PROFILE_SIGNAL_COUNTS))
        .select(
            "company_id",
            "company_name",
            *totals.columns[1:],
            "headlines",
            "employee_growth_rate",
            "summary_text",
        )
    )


def find_stale_summaries(
    companies: DataFrame, activities: DataFrame, summaries: DataFrame, now: datetime
) -> DataFrame:
    """Return companies that need a new summary, with the ``reason`` and the ``current_hash`` of their inputs."""
    counts = activities.groupBy("company_id").agg(
        count_distinct("activity_id").alias("activity_count")
    )
    reason = (
        when(col("generated_at").isNull(), "missing")
        .when(col("expires_at") <= now, "expired")
        .when(~col("source_hash").eqNullSafe(col("current_hash")), "changed")
    )
    return (
        companies.join(counts, "company_id", "left")
        .fillna({"activity_count": 0})
        .withColumn(
            "current_hash", sha2(concat_ws("|", "company_name", "activity_count"), 256)
        )
        .join(
            summaries.select("company_id", "source_hash", "generated_at", "expires_at"),
            "company_id",
            "left",
        )
        .withColumn("reason", reason)
        .where(col("reason").isNotNull())
    )


def generate_summaries(
    stale_df: DataFrame,
    activities: DataFrame,
    now: datetime,
    generator: TextGenerator,
    version: str,
) -> DataFrame:
    """Generate a summary for each row from ``find_stale_summaries``, with any language validation ``errors``."""
    facts = struct(
        _display_name(), "employee_count", "founded_date", "activity_count", "headlines"
    )
    model_inputs = _with_headlines(stale_df, headlines(activities, now)).withColumn(
        "facts", facts
    )
    summaries = model_inputs.select(
        "company_id",
        generator(col("facts")).alias("summary_text"),
        col("current_hash").alias("source_hash"),
        lit(version).alias("model_version"),
        lit(now).alias("generated_at"),
        lit(now + SUMMARY_TTL).alias("expires_at"),
    )
    # Checkpoint eagerly so downstream actions do not repeat the expensive generator calls.
    return checkpoint_dataframe(
        summaries.withColumn("errors", language_errors(col("summary_text")))
    )


def generate_openers(
    companies: DataFrame,
    activities: DataFrame,
    deals: DataFrame,
    now: datetime,
    generator: TextGenerator,
    lookback: timedelta = OPENER_WINDOW,
) -> DataFrame:
    """Generate a sales opener (``hook_talk``) for each company, or null if the text fails language validation.

    Each tenant with deals at the company gets an opener based only on that tenant's deal history. The row with a
    null ``tenant_id`` is the default for all other tenants. Only signals within ``lookback`` of ``now`` are cited.
    The output is checkpointed so the generator runs only once per opener.
    """
    conditions = {
        "deals_won": is_won(),
        "deals_lost": is_lost(),
        "deals_open": col("outcome") == "open",
    }
    history = deals.groupBy("company_id", "tenant_id").agg(
        *(count_if(c).alias(name) for name, c in conditions.items())
    )
    deal_counts = history.unionByName(
        companies.select("company_id"), allowMissingColumns=True
    ).fillna(0, list(conditions))
    recent = activities.where(col("activity_date") >= now - lookback)
    profiles = _with_headlines(
        companies.select("company_id", "company_name"),
        headlines(recent, now, SIGNAL_TYPES),
    )
    model_inputs = salted_join(
        checkpoint_dataframe(deal_counts),
        profiles,
        ["company_id"],
        ["tenant_id"],
        "inner",
    )
    openers = model_inputs.withColumn(
        "facts", struct(_display_name(), "headlines", *conditions)
    ).select(
        "company_id",
        "tenant_id",
        get("headlines", 0).alias("signal_title"),
        *conditions,
        generator(col("facts")).alias("hook_talk"),
    )
    text = col("hook_talk")
    return checkpoint_dataframe(openers).withColumn(
        "hook_talk", when(passes_language_check(text), text)
    )


def rate_leads(
    crm_events: DataFrame,
    companies: DataFrame,
    activities: DataFrame,
    as_of: date,
    now: datetime,
    rater: TextGenerator,
) -> DataFrame:
    """Score each lead from 0 to 100 with a model, based on its company's attributes and signals.

    The model must return a JSON object with an integer ``score`` and a Japanese ``reason``. It is called once
    per matched company rather than per lead. Unmatched leads are scored on their own fields, with ``matched`` set to
    false in the input. ``status`` is ``scored``, ``unmatched`` or ``bad_reply``; invalid responses give a null score.
    """
    leads = materialized(get_latest_leads(crm_events))
    matches = materialized(
        LeadMatcher(companies).match(leads, keep=["tenant_id", "lead_id"])
    )
    matched_companies = companies.join(
        matches.select("company_id").distinct(), "company_id"
    )
    activities = prefilter_for_join(matches, activities, ["company_id"])
    company_profiles = _with_headlines(
        with_signal_counts(matched_companies, activities, as_of),
        headlines(activities, now),
    )
    unmatched_leads = leads.join(
        matches.where(col("company_id").isNull()), "event_id", "left_semi"
    )
    profiles = company_profiles.unionByName(
        unmatched_leads.withColumn("headlines", array()), allowMissingColumns=True
    )

    join_key = coalesce(
        concat(lit("company "), "company_id"), concat(lit("lead "), "event_id")
    )
    facts = struct(
        _display_name(),
        "industry_code",
        "employee_count",
        *(coalesce(name, lit(0)).alias(name) for name in SIGNAL_WINDOWS),
        "headlines",
        col("company_id").isNotNull().alias("matched"),
        number_key(col("corporate_number")).isNotNull().alias("has_number"),
        is_non_empty(col("website_url")).alias("has_website"),
        is_non_empty(col("prefecture_code")).alias("has_prefecture"),
    )
    responses = profiles.withColumn("facts", facts).select(
        join_key.alias("subject"), rater(col("facts")).alias("reply")
    )

    response = col("reply")
    parsed = checkpoint_dataframe(responses).withColumn(
        "reply", parse_json_object(response, ["score", "reason"])
    )
    ratings = parsed.select(
        "subject",
        get_integer_member(response, "score").try_cast("int").alias("lead_score"),
        get_string_member(response, "reason").alias("reason"),
    )
    valid_ratings = ratings.where(
        col("lead_score").between(0, 100) & passes_language_check(col("reason"))
    )
    status = when(col("company_id").isNull(), "unmatched").when(
        col("lead_score").isNull(), "bad_reply"
    )
    return salted_join(
        matches.withColumn("subject", join_key),
        valid_ratings,
        ["subject"],
        ["event_id"],
    ).select(
        "tenant_id",
        "lead_id",
        "company_id",
        status.otherwise("scored").alias("status"),
        "lead_score",
        "reason",
    )


def _with_headlines(companies: DataFrame, titles: DataFrame) -> DataFrame:
    return companies.join(titles, "company_id", "left").withColumn(
        "headlines", coalesce("headlines", array())
    )


def _display_name() -> Column:
    """Return the normalized, trimmed company name for model input, or null if it is empty or garbled."""
    name = col("company_name")
    return when(~is_garbled(name), empty_to_null(strip(normalize_nfkc(name)))).alias(
        "company_name"
    )
