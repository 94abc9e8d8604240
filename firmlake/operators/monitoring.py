"""Service level metrics for the data lake: freshness, completeness and data volume."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    least,
    lit,
    octet_length,
    percentile_approx,
    sha2,
    trunc,
    try_divide,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from firmlake.functions.names import normalized_name
from firmlake.functions.text import is_non_empty
from firmlake.functions.times import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    delay,
    utc_day,
)
from firmlake.operators.activities import is_known_type
from firmlake.operators.leads import LeadMatcher, lead_events
from firmlake.operators.quantiles import percentile_rank, value_counts, values_at_ranks


class ServiceLevelTarget(NamedTuple):
    """A service level target: at least ``limit`` if higher is better, otherwise strictly below it."""

    limit: float
    higher_is_better: bool

    def met_by(self, value: Column) -> Column:
        """Return whether ``value`` meets the target. Null values evaluate to false."""
        return (
            value >= self.limit if self.higher_is_better else value < self.limit
        ).eqNullSafe(True)


TARGETS = {
    "completeness": ServiceLevelTarget(0.995, higher_is_better=True),
    "freshness_minutes": ServiceLevelTarget(60.0, higher_is_better=False),
    "match_rate": ServiceLevelTarget(0.98, higher_is_better=True),
    "crm_latency_minutes": ServiceLevelTarget(5.0, higher_is_better=False),
    "duplicate_rate": ServiceLevelTarget(0.001, higher_is_better=False),
}
CORE_FIELDS = ("company_name", "prefecture_code", "address")
PROFILE_FIELDS = (
    "corporate_number",
    "company_name",
    "address",
    "postal_code",
    "industry_code",
    "employee_count",
    "capital_amount",
    "listing_status",
    "founded_date",
    "website_url",
)

# Rank error is at most 1/2000 of the row count; distinct counts have a standard error of 0.6%.
_PERCENTILE_ACCURACY = 2000
_SKETCH_LOG_SIZE = 15


def measure_service_levels(
    companies: DataFrame, activities: DataFrame, crm_events: DataFrame
) -> DataFrame:
    """Return one row per metric in ``TARGETS`` with its ``value``, ``target`` and ``met`` flag."""

    def compute_rate(df: DataFrame, condition: Column) -> DataFrame:
        return df.agg(try_divide(count_if(condition), count("*")))

    def compute_p95_minutes(delay_counts: DataFrame) -> DataFrame:
        return values_at_ranks(delay_counts, [], {"p95": percentile_rank(95)}).select(
            col("p95") / MICROS_PER_MINUTE
        )

    def build_report(metric: str, value_df: DataFrame) -> DataFrame:
        target = TARGETS[metric]
        return value_df.toDF("value").select(
            lit(metric), "value", lit(target.limit), target.met_by(col("value"))
        )

    dedup_keys = companies.select(
        normalized_name(col("company_name")).alias("name"), "prefecture_code"
    )
    dedup_keys = dedup_keys.groupBy("name", "prefecture_code").count()
    matches = LeadMatcher(companies).match(lead_events(crm_events))
    reports = [
        build_report(
            "completeness",
            compute_rate(
                companies, least(*(is_non_empty(col(field)) for field in CORE_FIELDS))
            ),
        ),
        build_report(
            "freshness_minutes", compute_p95_minutes(_arrival_delay_counts(activities))
        ),
        build_report(
            "match_rate", compute_rate(matches, col("company_id").isNotNull())
        ),
        build_report(
            "crm_latency_minutes",
            compute_p95_minutes(_response_delay_counts(crm_events)),
        ),
        build_report(
            "duplicate_rate",
            dedup_keys.agg(try_divide(F.sum("count") - count("*"), F.sum("count"))),
        ),
    ]
    return reduce(DataFrame.union, reports).toDF("metric", "value", "target", "met")


def measure_daily_freshness(activities: DataFrame) -> DataFrame:
    """Compute the late arrival count and the exact median and p95 delay per ingestion date and activity type."""
    group_cols = ["dt", "activity_type"]
    target = TARGETS["freshness_minutes"]
    delays = _arrival_delay_counts(
        activities.filter(is_known_type()).withColumn("dt", utc_day(col("created_at"))),
        group_cols,
    )
    late_count = _sum_counts_where(~target.met_by(col("value") / MICROS_PER_MINUTE))
    counts = delays.groupBy(*group_cols).agg(
        F.sum("count").alias("activity_count"), late_count.alias("late_count")
    )
    ranks = {"p50_minutes": percentile_rank(50), "p95_minutes": percentile_rank(95)}
    percentiles = values_at_ranks(delays, group_cols, ranks)
    percentiles = percentiles.withColumns(
        {name: col(name) / MICROS_PER_MINUTE for name in ranks}
    )
    return counts.join(percentiles, group_cols).withColumn(
        "met", target.met_by(col("p95_minutes"))
    )


def estimate_freshness(activities: DataFrame) -> DataFrame:
    """Estimate ingestion delay percentiles per type, without deduplicating. Only fixed-size sketches are shuffled."""
    percents = (50, 95, 99)
    delays = activities.select(
        "activity_type",
        (delay("activity_date", "created_at") / MICROS_PER_MINUTE).alias("minutes"),
    )
    estimates = percentile_approx(
        "minutes", [percent / 100 for percent in percents], _PERCENTILE_ACCURACY
    )
    percentile_cols = [
        estimates[index].alias(f"p{percent}_minutes")
        for index, percent in enumerate(percents)
    ]
    return (
        delays.dropna()
        .groupBy("activity_type")
        .agg(count("*").alias("row_count"), *percentile_cols)
    )


def estimate_coverage(activities: DataFrame) -> DataFrame:
    """Estimate distinct companies per activity type and month, merging the HLL sketches for the ``all`` period."""
    sketch = hll_union_agg("sketch")
    # Union the sketch with itself: an unmerged sketch uses an estimator that depends on row order.
    estimate = hll_sketch_estimate(hll_union(sketch, sketch))
    return (
        activities.filter(
            is_known_type()
            & col("company_id").isNotNull()
            & col("activity_date").isNotNull()
        )
        .groupBy(
            "activity_type",
            trunc(utc_day(col("activity_date")), "month").alias("month"),
        )
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(xxhash64("company_id"), _SKETCH_LOG_SIZE).alias("sketch"),
        )
        .withColumn(
            "period", explode(array(date_format("month", "yyyy-MM"), lit("all")))
        )
        .groupBy("activity_type", "period")
        .agg(F.sum("rows").alias("row_count"), estimate.alias("company_estimate"))
    )


def measure_sync_timeliness(crm_events: DataFrame) -> DataFrame:
    """Count on-time, late and unanswered lead events per tenant, and compute the exact p95 latency."""
    latency = col("value")
    on_time_count = _sum_counts_where(
        TARGETS["crm_latency_minutes"].met_by(latency / MICROS_PER_MINUTE)
    )
    delays = _response_delay_counts(crm_events, ["tenant_id"])
    counts = delays.groupBy("tenant_id").agg(
        F.sum("count").alias("lead_events"),
        on_time_count.alias("on_time"),
        (_sum_counts_where(latency.isNotNull()) - on_time_count).alias("late"),
        _sum_counts_where(latency.isNull()).alias("unanswered"),
        (on_time_count / F.sum("count")).alias("on_time_rate"),
    )
    p95 = values_at_ranks(delays, ["tenant_id"], {"p95": percentile_rank(95)})
    return counts.join(
        p95.select("tenant_id", (col("p95") / MICROS_PER_SECOND).alias("p95_seconds")),
        "tenant_id",
        "left",
    )


def measure_field_completeness(
    companies: DataFrame, fields: Sequence[str] = PROFILE_FIELDS
) -> DataFrame:
    """Compute the fill rate of each company field per prefecture in a single pass."""

    def count_filled(name: str) -> Column:
        is_string = companies.schema[name].dataType == StringType()
        return count_if(
            is_non_empty(col(name)) if is_string else col(name).isNotNull()
        ).alias(name)

    code = col("prefecture_code")
    return (
        companies.groupBy(
            when(is_non_empty(code), code).otherwise("unknown").alias("prefecture_code")
        )
        .agg(count("*").alias("company_count"), *map(count_filled, fields))
        .unpivot(
            ["prefecture_code", "company_count"], list(fields), "field_name", "filled"
        )
        .select("prefecture_code", "field_name", "company_count", "filled")
        .withColumn("fill_rate", col("filled") / col("company_count"))
        .withColumn("met", TARGETS["completeness"].met_by(col("fill_rate")))
    )


def measure_feed_volumes(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row count, total bytes, duplicate bytes and share of daily volume per feed and day.

    Each feed must have two columns: arrival time, then content. Content is hashed so payloads are not shuffled.
    """
    feed_dfs = [
        df.toDF("arrived_at", "content").select(
            lit(feed).alias("feed"),
            utc_day(col("arrived_at")).alias("dt"),
            unhex(sha2("content", 256)).alias("digest"),
            coalesce(octet_length("content"), lit(0)).alias("size"),
        )
        for feed, df in feeds.items()
    ]
    occurrences, size = col("count"), col("size")
    digest_counts = (
        reduce(DataFrame.union, feed_dfs)
        .groupBy("feed", "dt", "digest", "size")
        .count()
    )
    daily_volumes = digest_counts.groupBy("feed", "dt").agg(
        F.sum(occurrences).alias("row_count"),
        F.sum(occurrences * size).alias("content_bytes"),
        F.sum((occurrences - 1) * size).alias("repeated_bytes"),
    )
    daily_total_bytes = F.sum("content_bytes").over(Window.partitionBy("dt"))
    return daily_volumes.withColumn(
        "day_share", try_divide("content_bytes", daily_total_bytes)
    )


def _arrival_delay_counts(
    activities: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ``value_counts`` of ingestion delay for deduplicated activities."""
    delays = activities.select(
        "activity_id", *group_cols, delay("activity_date", "created_at").alias("delay")
    )
    return value_counts(
        delays.filter(col("delay").isNotNull()).distinct(), group_cols, col("delay")
    )


def _response_delay_counts(
    crm_events: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ``value_counts`` of enrichment latency (null if never enriched) for deduplicated lead events."""
    delays = lead_events(crm_events).select(
        "event_id", *group_cols, delay("occurred_at", "enriched_at").alias("delay")
    )
    return value_counts(delays.distinct(), group_cols, col("delay"))


def _sum_counts_where(condition: Column) -> Column:
    return F.sum(when(condition, col("count")).otherwise(0))
