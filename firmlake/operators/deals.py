"""Aggregate CRM webhook events into deals, link them to companies, and analyze their outcomes."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    floor,
    least,
    lit,
    lower,
    map_from_arrays,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from firmlake.frames import listed
from firmlake.functions.numbers import exact_sum
from firmlake.functions.scoring import POINTS_PER_UNIT, Weights, score_to_points
from firmlake.functions.text import is_non_empty, strip
from firmlake.functions.times import MICROS_PER_DAY, elapsed_micros, utc_day, utc_today
from firmlake.operators.enrichment import with_sector
from firmlake.operators.intent import (
    FEATURES,
    compute_point_in_time_features,
    with_scores,
)
from firmlake.operators.quantiles import (
    percentile_rank,
    upper_median_rank,
    value_counts,
    values_at_ranks,
)
from firmlake.operators.skew import prefilter_for_join, salted_join
from firmlake.sources.files import checkpoint_dataframe, materialized

DEAL_KEY = ("tenant_id", "deal_id")
# Maps each CRM to its account id column in the company master.
ACCOUNT_COLUMNS = {
    "salesforce": "salesforce_account_id",
    "hubspot": "hubspot_company_id",
}
SCORE_BANDS = 10


def is_won() -> Column:
    """Check whether a deal was won."""
    return col("outcome") == "won"


def is_lost() -> Column:
    """Check whether a deal was lost."""
    return col("outcome") == "lost"


def build_account_index(companies: DataFrame) -> DataFrame:
    """Map each ``crm`` and ``account_id`` to its match count and the matching company with the lowest id."""
    account_ids = map_from_arrays(
        lit(list(ACCOUNT_COLUMNS)), array(*ACCOUNT_COLUMNS.values())
    )
    return (
        companies.select(
            "company_id",
            "company_name",
            explode(account_ids).alias("crm", "account_id"),
        )
        .filter(col("account_id").isNotNull())
        .groupBy("crm", "account_id")
        .agg(
            count("*").alias("matches"),
            F.min("company_id").alias("company_id"),
            min_by("company_name", "company_id").alias("company_name"),
        )
    )


def resolve_accounts(crm_events: DataFrame, companies: DataFrame) -> DataFrame:
    """Look up each tenant's webhook account ids using ``build_account_index``, keeping unmatched accounts."""
    accounts = (
        crm_events.filter(is_non_empty(col("account_id")))
        .select("tenant_id", "crm", "account_id")
        .distinct()
    )
    resolved = salted_join(
        accounts, build_account_index(companies), ["crm", "account_id"], ["tenant_id"]
    )
    return resolved.fillna({"matches": 0}).select(
        *accounts.columns, "matches", "company_id", "company_name"
    )


def extract_deal_events(crm_events: DataFrame) -> DataFrame:
    """Return deduplicated deal webhook events with only the columns needed to build deals."""
    events = crm_events.filter(col("object_type") == "deal").withColumnRenamed(
        "object_id", "deal_id"
    )
    return events.select(
        "event_id", *DEAL_KEY, "crm", "occurred_at", "account_id", "stage", "amount_jpy"
    ).distinct()


def aggregate_deal_events(events: DataFrame, companies: DataFrame) -> DataFrame:
    """Build one row per deal from ``extract_deal_events`` using the latest non-null values, so deals can reopen."""

    def last_non_null(column: str) -> Column:
        return max_by(
            column, when(col(column).isNotNull(), struct("occurred_at", "event_id"))
        )

    deals = events.groupBy(*DEAL_KEY).agg(
        *(
            last_non_null(column).alias(column)
            for column in ("crm", "account_id", "amount_jpy")
        ),
        lower(strip(last_non_null("stage"))).alias("stage"),
        F.min("occurred_at").alias("opened_at"),
        F.max("occurred_at").alias("last_event_at"),
        count("*").alias("event_count"),
    )
    is_closed = col("stage").isin("won", "lost")
    return salted_join(
        checkpoint_dataframe(deals),
        build_account_index(companies),
        ["crm", "account_id"],
        DEAL_KEY,
    ).select(
        *DEAL_KEY,
        "account_id",
        "company_id",
        "stage",
        when(is_closed, col("stage")).otherwise("open").alias("outcome"),
        "amount_jpy",
        "opened_at",
        when(is_closed, col("last_event_at")).alias("closed_at"),
        "event_count",
    )


def summarize_wins_by_sector(
    deals: DataFrame, companies: DataFrame, code_lists: DataFrame
) -> DataFrame:
    """Summarize won and lost deals, revenue won and median days to win by tenant and sector."""
    keys = ["tenant_id", "sector"]
    sectors = with_sector(companies, code_lists).select("company_id", "sector")
    sector_deals = salted_join(materialized(deals), sectors, ["company_id"], DEAL_KEY)
    sector_deals = checkpoint_dataframe(sector_deals.fillna({"sector": "unknown"}))
    totals = sector_deals.groupBy(*keys).agg(
        count("*").alias("deals"),
        count_if(is_won()).alias("won"),
        count_if(is_lost()).alias("lost"),
        try_divide(count_if(is_won()), count_if(is_won() | is_lost())).alias(
            "win_rate"
        ),
        exact_sum(when(is_won(), col("amount_jpy"))).alias("won_amount_jpy"),
    )
    median_ranks = {"lower": percentile_rank(50), "upper": upper_median_rank}
    durations = value_counts(
        sector_deals.filter(is_won()), keys, elapsed_micros("opened_at", "closed_at")
    )
    median = ((col("lower") + col("upper")) / (2 * MICROS_PER_DAY)).alias(
        "median_days_to_win"
    )
    return totals.join(
        values_at_ranks(durations, keys, median_ranks).select(*keys, median),
        keys,
        "left",
    )


def with_features_at_opening(
    deals: DataFrame, activities: DataFrame, headcounts: DataFrame
) -> DataFrame:
    """Add the company's point-in-time features and score to each linked deal, as of the day before it opened."""
    linked = deals.filter(col("company_id").isNotNull())
    linked = materialized(
        linked.withColumn("day", date_sub(utc_day(col("opened_at")), 1))
    )
    # With no deals the date bounds are null and any date works, so default to today.
    start, end = (
        day or utc_today() for day in linked.agg(F.min("day"), F.max("day")).first()
    )
    spine = linked.select("company_id", "day").distinct()
    activities, headcounts = (
        prefilter_for_join(spine, df, ["company_id"]) for df in (activities, headcounts)
    )
    features = with_scores(
        compute_point_in_time_features(
            spine, activities, headcounts, start, end, as_known=True
        )
    )
    deal_features = salted_join(linked, features, ["company_id", "day"], DEAL_KEY)
    return deal_features.select(
        *deals.columns, col("day").alias("feature_date"), *FEATURES, "composite_score"
    )


def compute_conversion_lift(deal_features: DataFrame) -> DataFrame:
    """Compute the win rate of closed deals in ten equal-width score bands, and the lift over the overall win rate."""
    band = floor(
        score_to_points(col("composite_score")) * SCORE_BANDS / POINTS_PER_UNIT
    )
    bands = (
        deal_features.filter(is_won() | is_lost())
        .groupBy(least(band, lit(SCORE_BANDS - 1)).cast("int").alias("score_band"))
        .agg(count("*").alias("deals"), count_if(is_won()).alias("won"))
        .withColumn("win_rate", col("won") / col("deals"))
    )
    # An unpartitioned window is safe here: there is at most one row per band.
    global_window = Window.partitionBy()
    overall_win_rate = F.sum("won").over(global_window) / F.sum("deals").over(
        global_window
    )
    return bands.withColumn("lift", try_divide("win_rate", overall_win_rate))


def evaluate_ranking(
    scored: DataFrame, score_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Measure how well a four-decimal score separates won from lost deals, using mean scores and the exact ``auc``.

    Won/lost pairs are counted from a histogram of at most 10,001 score values to avoid a cross join.
    """
    won = col("won")
    lost = col("lost")
    points = col("points")
    histogram = (
        scored.filter(is_won() | is_lost())
        .groupBy(*keys, score_to_points(col(score_col)).alias("points"))
        .agg(count_if(is_won()).alias("won"), count_if(is_lost()).alias("lost"))
        .withColumn(
            "beaten",
            F.sum(lost).over(Window.partitionBy(*keys).orderBy(points)) - lost / 2,
        )
    )
    return histogram.groupBy(*keys).agg(
        coalesce(F.sum(won + lost), lit(0)).alias("deals"),
        (try_divide(F.sum(won * points), F.sum(won)) / POINTS_PER_UNIT).alias(
            "mean_won_score"
        ),
        (try_divide(F.sum(lost * points), F.sum(lost)) / POINTS_PER_UNIT).alias(
            "mean_lost_score"
        ),
        try_divide(
            F.sum(won * col("beaten")), F.sum(won).cast("double") * F.sum(lost)
        ).alias("auc"),
    )


def compare_weights(
    deal_features: DataFrame, variants: Mapping[str, Weights]
) -> DataFrame:
    """Run ``evaluate_ranking`` on the intent score for each named set of weights."""
    features = checkpoint_dataframe(deal_features.select("outcome", *FEATURES))
    scored = [
        with_scores(features, weights).withColumn("variant", lit(name))
        for name, weights in variants.items()
    ]
    metrics = evaluate_ranking(
        reduce(DataFrame.union, scored), "composite_score", ["variant"]
    )
    variant_names = listed(deal_features.sparkSession, "variant", list(variants))
    return variant_names.join(metrics, "variant", "left").fillna({"deals": 0})
