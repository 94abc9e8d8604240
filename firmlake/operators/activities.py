"""Clean hiring, news, funding and filing activities, and detect new signals in them."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    greatest,
    lag,
    lead,
    length,
    lit,
    lower,
    max_by,
    sort_array,
    struct,
    trunc,
    when,
)

from firmlake.functions.json_values import (
    get_integer_member,
    is_json,
    get_object_member,
    parse_json_object,
    get_string_member,
    get_string_array_member,
)
from firmlake.functions.language import passes_language_check
from firmlake.functions.numbers import exact_sum
from firmlake.functions.text import empty_to_null, normalize_nfkc, strip
from firmlake.functions.times import (
    MICROS_PER_DAY,
    elapsed_micros,
    start_of_day,
    utc_day,
)
from firmlake.operators.constraints import find_orphans, flag_orphans
from firmlake.operators.ordering import top_per_key
from firmlake.sources import serving
from firmlake.sources.files import checkpoint_dataframe

ACTIVITY_TYPES = ("job_posting", "news", "funding", "ir_filing")
DELTA_STRENGTH = 1.0
HEADLINES = 3
HIRING_PAUSE_DAYS = 60
MAX_PLAUSIBLE_JPY = 10**15


def newest_first() -> list[Column]:
    """Return the sort order for activities: date descending with nulls last, then id as a tiebreaker."""
    return [desc("activity_date"), desc("activity_id")]


def is_known_type() -> Column:
    """Check whether ``activity_type`` exactly matches one of ``ACTIVITY_TYPES``."""
    return col("activity_type").isin(*ACTIVITY_TYPES)


def is_fresh(as_of: date) -> Column:
    """Check whether an activity is dated the day before ``as_of`` or later, including future dates."""
    return col("activity_date") >= start_of_day(as_of - timedelta(days=1))


def normalize_activities(activities: DataFrame) -> DataFrame:
    """Normalize the type and title, and fill nulls with the serving table's defaults."""
    normalized = {
        "activity_type": _normalized_type(),
        "title": empty_to_null(strip(normalize_nfkc(col("title")))),
    }
    defaults = {
        name: coalesce(name, lit(value))
        for name, value in serving.ACTIVITIES.defaults.items()
    }
    return activities.withColumns(normalized | defaults)


def validate_activities(activities: DataFrame, companies: DataFrame) -> DataFrame:
    """Deduplicate raw activities and add ``reject_reason``, which is null if the row can be served once normalized."""
    payload = col("raw_payload")
    has_missing_field = greatest(
        *(col(name).isNull() for name in serving.ACTIVITIES.required)
    )
    reason = (
        when(has_missing_field, "missing_field")
        .when(~_normalized_type().isin(*ACTIVITY_TYPES), "unknown_type")
        .when(col("is_orphan"), "unknown_company")
        .when(
            length("source_url") > serving.ACTIVITIES.max_length["source_url"],
            "url_too_long",
        )
        .when(~col("signal_strength").between(0, 1), "bad_strength")
        .when(payload.isNotNull() & ~is_json(payload), "bad_payload")
    )
    flagged = flag_orphans(
        activities.distinct(), find_orphans(activities, companies), ["activity_id"]
    )
    return flagged.withColumn("reject_reason", reason).drop("is_orphan")


def get_latest_per_type(activities: DataFrame) -> DataFrame:
    """Return the latest activity for each company and type."""
    return top_per_key(activities, ["company_id", "activity_type"], newest_first())


def detect_deltas(activities: DataFrame, as_of: date) -> DataFrame:
    """Return the latest fresh activity for each company and type, with maximum signal strength.

    Filtering before ranking gives the same result and lets the scan skip older data.
    """
    return get_latest_per_type(activities.filter(is_fresh(as_of))).withColumn(
        "signal_strength", lit(DELTA_STRENGTH)
    )


def count_deltas(activities: DataFrame, as_of: date) -> DataFrame:
    """Count the rows per type that ``detect_deltas`` would return, without the cost of ranking."""
    company_types = (
        activities.filter(is_fresh(as_of))
        .select("company_id", "activity_type")
        .distinct()
    )
    return company_types.groupBy("activity_type").agg(count("*").alias("deltas"))


def build_timelines(
    activities: DataFrame, types: Sequence[str] = ACTIVITY_TYPES, limit: int = 10
) -> DataFrame:
    """Return each company's latest dated activities of the given types, ranked in ``timeline_position``."""
    output_cols = ["activity_id", "activity_type", "activity_date", "title"]
    dated = activities.filter(
        col("company_id").isNotNull() & col("activity_date").isNotNull()
    )
    entries = (
        dated.filter(col("activity_type").isin(*types))
        .select("company_id", *output_cols)
        .distinct()
    )
    latest = top_per_key(
        entries, ["company_id"], newest_first(), limit, "timeline_position"
    )
    return latest.select("company_id", "timeline_position", *output_cols)


def headlines(
    activities: DataFrame, cutoff: datetime, types: Sequence[str] = ACTIVITY_TYPES
) -> DataFrame:
    """Collect each company's three latest titles that pass the language check into ``headlines``, newest first."""
    before_cutoff = activities.filter(
        col("activity_type").isin(*types) & (col("activity_date") < cutoff)
    )
    latest = build_timelines(
        before_cutoff.filter(passes_language_check(col("title"))), types, HEADLINES
    )
    window = Window.partitionBy("company_id").orderBy(*newest_first())
    titles = array_compact(
        array(*(lead("title", offset).over(window) for offset in range(HEADLINES)))
    )
    with_headlines = latest.withColumn("headlines", titles)
    return with_headlines.filter(col("timeline_position") == 1).select(
        "company_id", "headlines"
    )


def detect_resumed_hiring(
    activities: DataFrame, companies: DataFrame, pause_days: int = HIRING_PAUSE_DAYS
) -> DataFrame:
    """Return the job postings that end a hiring pause of at least ``pause_days``.

    Only the first posting of a day can end a pause, so postings are pre-aggregated by company and day.
    This limits skew by capping each window partition at one row per day.
    """
    if pause_days < 1:
        raise ValueError("a pause lasts at least one day")
    postings = activities.filter(
        (col("activity_type") == "job_posting") & col("activity_date").isNotNull()
    )
    daily_postings = postings.groupBy(
        "company_id", utc_day(col("activity_date")).alias("day")
    ).agg(
        F.min(struct("activity_date", "activity_id")).alias("first"),
        F.max("activity_date").alias("last"),
    )
    gap_days = floor(
        elapsed_micros("previous_posting_at", "resumed_at") / MICROS_PER_DAY
    ).cast("int")
    return (
        daily_postings.select(
            "company_id",
            "first.activity_id",
            col("first.activity_date").alias("resumed_at"),
            lag("last")
            .over(Window.partitionBy("company_id").orderBy("day"))
            .alias("previous_posting_at"),
        )
        .withColumn("pause_days", gap_days)
        .filter(col("pause_days") >= pause_days)
        .join(companies.select("company_id", "company_name"), "company_id")
        .select(
            "activity_id",
            "company_id",
            "company_name",
            "resumed_at",
            "previous_posting_at",
            "pause_days",
        )
    )


def aggregate_funding(activities: DataFrame) -> DataFrame:
    """Aggregate funding event payloads per company: disclosed amounts, investors and the latest round."""
    events = activities.filter(
        (col("activity_type") == "funding") & col("company_id").isNotNull()
    )
    events = events.select(
        "company_id", "activity_id", "activity_date", "raw_payload"
    ).distinct()
    payload = col("payload")
    amount = get_integer_member(payload, "amount_jpy").try_cast("bigint")
    parsed = checkpoint_dataframe(
        events.withColumn(
            "payload",
            parse_json_object(col("raw_payload"), ["round", "amount_jpy", "investors"]),
        ).select(
            "company_id",
            struct("activity_date", "activity_id").alias("order"),
            when(amount.between(0, MAX_PLAUSIBLE_JPY), amount).alias("amount"),
            get_string_member(payload, "round").alias("stage"),
            get_string_array_member(payload, "investors").alias("investors"),
        )
    )
    totals = parsed.groupBy("company_id").agg(
        count("*").alias("rounds"),
        count("amount").alias("disclosed_rounds"),
        exact_sum(col("amount")).alias("total_jpy"),
        max_by("stage", "order").alias("latest_round"),
    )
    # Deduplicate across tasks before collecting, so a company's aggregation buffer is no larger than its result.
    unique_investors = parsed.select(
        "company_id", explode("investors").alias("investor")
    ).distinct()
    collected = unique_investors.groupBy("company_id").agg(
        sort_array(collect_list("investor")).alias("investors")
    )
    investors = coalesce("investors", array()).alias("investors")
    joined = totals.join(collected, "company_id", "left")
    return joined.select(
        "company_id",
        "rounds",
        "disclosed_rounds",
        "total_jpy",
        investors,
        "latest_round",
    )


def aggregate_demand_by_role(activities: DataFrame) -> DataFrame:
    """Aggregate postings, hiring companies, openings and the mean salary midpoint by month and role.

    A posting without a positive number of openings counts as one. Invalid salary ranges are excluded from the mean.
    """
    postings = activities.filter(
        (col("activity_type") == "job_posting") & col("activity_date").isNotNull()
    )
    payload = col("payload")
    min_salary = col("min")
    max_salary = col("max")
    openings = greatest(get_integer_member(payload, "openings").try_cast("int"), lit(1))
    is_valid_range = (min_salary > 0) & max_salary.between(
        min_salary, MAX_PLAUSIBLE_JPY
    )
    return (
        postings.select("activity_id", "company_id", "activity_date", "raw_payload")
        .distinct()
        .withColumn(
            "payload",
            parse_json_object(col("raw_payload"), ["role", "openings", "salary_jpy"]),
        )
        .withColumn("salary", get_object_member(payload, "salary_jpy", ["min", "max"]))
        .withColumns(
            {
                bound: get_integer_member(col("salary"), bound).try_cast("bigint")
                for bound in ("min", "max")
            }
        )
        .groupBy(
            trunc(utc_day(col("activity_date")), "month").alias("month_start"),
            coalesce(get_string_member(payload, "role"), lit("unknown")).alias("role"),
        )
        .agg(
            count("*").alias("postings"),
            count_distinct("company_id").alias("companies"),
            F.sum(openings).alias("openings"),
            avg(when(is_valid_range, min_salary / 2 + max_salary / 2)).alias(
                "mean_salary_jpy"
            ),
        )
    )


def _normalized_type() -> Column:
    return lower(strip(col("activity_type")))
