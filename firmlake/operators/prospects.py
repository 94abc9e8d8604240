"""Sales queries over scored companies: prospect rankings, score changes, market size and name search."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    asc,
    bit_count,
    broadcast,
    col,
    collect_list,
    count_if,
    desc,
    greatest,
    grouping_id,
    inline,
    lit,
    row_number,
    size,
    struct,
    when,
)

from firmlake.frames import listed
from firmlake.functions.names import jaccard_similarity, build_name_key, trigrams
from firmlake.functions.scoring import POINTS_PER_UNIT, score_to_points
from firmlake.functions.segments import get_region_by_code, size_segment
from firmlake.operators.activities import newest_first
from firmlake.operators.enrichment import (
    build_industry_dimension,
    prefectures,
    with_sector,
)
from firmlake.operators.intent import SIGNAL_TYPES
from firmlake.operators.ordering import (
    MAX_TOP,
    with_global_row_number,
    top_per_key,
    with_score_ranks,
)
from firmlake.sources.files import checkpoint_dataframe

MIN_SCORE_CHANGE = 0.5
SHARP_CHANGE = 0.1
SEARCH_SIMILARITY = 0.3


@dataclass(frozen=True)
class TargetCriteria:
    """Filter criteria for a target list. Headcount bounds are inclusive."""

    prefecture_codes: tuple[str, ...]
    sectors: tuple[str, ...]
    min_employees: int
    max_employees: int
    min_score: float = 0.0
    min_job_postings: int = 0


def highest_score_first() -> list[Column]:
    """Return the prospect sort order: score descending, with company ID as the tiebreaker."""
    return [desc("composite_score"), asc("company_id")]


def rank_prospects(scored_df: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Rank companies overall, by prefecture and by industry, and join their dimension names."""
    prefecture = col("prefecture_code")
    industry = col("industry_code")
    scopes = {
        "overall_rank": lit(""),
        "prefecture_rank": prefecture,
        "industry_rank": industry,
    }
    facts = scored_df.select(
        "company_id",
        "score_date",
        "company_name",
        prefecture,
        industry,
        "composite_score",
    )
    return (
        with_score_ranks(facts, "company_id", "composite_score", scopes)
        .join(prefectures(code_lists), "prefecture_code", "left")
        .join(build_industry_dimension(code_lists), "industry_code", "left")
    )


def select_targets(
    scored_df: DataFrame, code_lists: DataFrame, criteria: TargetCriteria
) -> DataFrame:
    """Return all companies that meet the criteria, with ``list_position`` assigned by descending score."""
    output_cols = [
        "company_name",
        "prefecture_code",
        "sector",
        "employee_count",
        "job_postings_30d",
        "composite_score",
    ]
    targets = with_sector(scored_df, code_lists).filter(
        col("prefecture_code").isin(*criteria.prefecture_codes)
        & col("sector").isin(*criteria.sectors)
        & col("employee_count").between(criteria.min_employees, criteria.max_employees)
        & (col("job_postings_30d") >= criteria.min_job_postings)
        & (col("composite_score") >= criteria.min_score)
    )
    ranked = with_global_row_number(
        targets.select("company_id", *output_cols),
        highest_score_first(),
        "list_position",
    )
    return ranked.select("company_id", "list_position", *output_cols)


def get_top_prospects(
    scored_df: DataFrame, activities: DataFrame, before: datetime, count: int = 20
) -> DataFrame:
    """Return the top ``count`` prospects, each with its latest signal earlier than ``before`` for use in outreach."""
    if count > MAX_TOP:
        raise ValueError(
            f"a call list holds at most {MAX_TOP} companies; use select_targets for more"
        )
    candidates = scored_df.select("company_id", "company_name", "composite_score")
    top_prospects = checkpoint_dataframe(
        candidates.orderBy(*highest_score_first()).limit(count)
    )
    signals = activities.filter(
        col("activity_type").isin(*SIGNAL_TYPES) & (col("activity_date") < before)
    )
    prospect_signals = signals.join(broadcast(top_prospects), "company_id", "left_semi")
    latest_signals = top_per_key(
        prospect_signals, ["company_id"], newest_first()
    ).select(
        "company_id",
        col("activity_type").alias("signal_type"),
        col("activity_date").alias("signal_date"),
        col("title").alias("signal_title"),
    )
    # The limit above bounds both the broadcast and this unpartitioned window.
    rank = (
        row_number().over(Window.orderBy(*highest_score_first())).alias("prospect_rank")
    )
    return top_prospects.join(latest_signals, "company_id", "left").select(rank, "*")


def find_large_score_changes(
    history: DataFrame,
    companies: DataFrame,
    start_date: date,
    end_date: date,
    min_change: float = SHARP_CHANGE,
) -> DataFrame:
    """Return companies whose score rose or fell by at least ``min_change`` from ``start_date`` to ``end_date``."""

    def get_score_on(score_date: date) -> Column:
        return F.max(when(col("score_date") == score_date, col("composite_score")))

    change = (
        score_to_points(col("current_score")) - score_to_points(col("previous_score"))
    ) / POINTS_PER_UNIT
    large_changes = (
        history.groupBy("company_id")
        .agg(
            get_score_on(start_date).alias("previous_score"),
            get_score_on(end_date).alias("current_score"),
        )
        .withColumn("score_change", change)
        .filter(F.abs("score_change") >= min_change)
        .withColumn("direction", when(col("score_change") > 0, "up").otherwise("down"))
    )
    return companies.select("company_id", "company_name").join(
        large_changes, "company_id"
    )


def compute_market_size(scored_df: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Roll up company count, headcount and intent by region, size segment and sector, with subtotals per ``depth``."""
    levels = ["region", "size_segment", "sector"]
    employees = col("employee_count")
    score = col("composite_score")
    return (
        with_sector(scored_df, code_lists)
        .withColumns(
            {
                "region": get_region_by_code(col("prefecture_code")),
                "size_segment": size_segment(employees),
            }
        )
        .fillna("unknown", levels)
        .rollup(*levels)
        .agg(
            (len(levels) - bit_count(grouping_id())).alias("depth"),
            F.count("*").alias("company_count"),
            F.sum(greatest(employees, lit(0))).alias("employees"),
            (F.sum(score_to_points(score)) / F.count("*") / POINTS_PER_UNIT).alias(
                "mean_score"
            ),
            count_if(score >= MIN_SCORE_CHANGE).alias("high_intent"),
        )
        .fillna("all", levels)
        .select(
            "depth", *levels, "company_count", "employees", "mean_score", "high_intent"
        )
    )


def search_names(
    companies: DataFrame,
    terms: Sequence[str],
    threshold: float = SEARCH_SIMILARITY,
    max_hits: int = 20,
) -> DataFrame:
    """Return the top ``max_hits`` name matches per term, by substring or trigram similarity, in a single scan."""
    # A scalar subquery holding one array, bounded by the number of terms, that each task explodes locally.
    term_list = (
        listed(companies.sparkSession, "term", sorted(set(terms)) or [""])
        .withColumn("term_key", build_name_key(col("term")))
        .withColumn("term_grams", trigrams(col("term_key")))
        .agg(collect_list(struct("term", "term_key", "term_grams")))
        .scalar()
    )
    intersection_size = size(array_intersect("grams", "term_grams"))
    matches = (
        companies.select(
            "company_id",
            "company_name",
            build_name_key(col("company_name")).alias("key"),
        )
        .withColumns({"grams": trigrams(col("key")), "terms": term_list})
        .select("*", inline("terms"))
        .filter(col("key").isNotNull() & col("term_key").isNotNull())
        .withColumn(
            "similarity",
            jaccard_similarity(intersection_size, size("grams"), size("term_grams")),
        )
        .withColumn("is_substring", col("key").contains(col("term_key")))
        .filter(col("is_substring") | (col("similarity") >= threshold))
    )
    top_matches = top_per_key(
        matches, ["term"], [desc("similarity"), asc("company_id")], max_hits, "hit_rank"
    )
    return top_matches.select(
        "term", "hit_rank", "company_id", "company_name", "similarity", "is_substring"
    )
