"""Buying intent: daily scores, score history and prospect lists."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from firmlake.functions.times import start_of_next_day
from firmlake.jobs import features as jobs
from firmlake.operators import intent, prospects
from firmlake.plans import AS_OF
from firmlake.plans._inputs import SCORING_TABLES, load_scored_companies
from firmlake.sources.lake import open_lake
from firmlake.sources.tables import read_table, read_tables

# Mid-market construction, manufacturing and IT companies in the Tokyo, Nagoya and Osaka areas that are hiring.
METRO_MID_MARKET = prospects.TargetCriteria(
    prefecture_codes=("11", "12", "13", "14", "23", "27"),
    sectors=("construction", "manufacturing", "information"),
    min_employees=10,
    max_employees=999,
    min_score=0.2,
    min_job_postings=1,
)


def activity_features(
    spark: SparkSession, tables: str, as_of: date = AS_OF
) -> DataFrame:
    """Count each company's recent job postings, funding events and news mentions as scoring features."""
    companies, activities = read_tables(spark, tables, "companies", "activities")
    return intent.with_signal_counts(companies.select("company_id"), activities, as_of)


def daily_intent_scores(
    spark: SparkSession, tables: str, lake: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Compute and store each company's daily intent score from hiring, growth, funding and news signals."""
    features_zone = open_lake(spark, lake).features
    jobs.write_daily_scores(
        *read_tables(spark, tables, *SCORING_TABLES), features_zone, as_of
    )
    return jobs.intent_scores(features_zone).read(spark, [as_of])


def intent_breakdown(
    spark: SparkSession, tables: str, as_of: date = AS_OF
) -> DataFrame:
    """Return all four score components for each company, including news, and the largest contributor."""
    breakdown = intent.explain_scores(load_scored_companies(spark, tables, as_of))
    component_columns = [
        "hiring_intent",
        "growth_intent",
        "funding_intent",
        "news_intent",
    ]
    return breakdown.select(
        "company_id", *component_columns, "composite_score", "leading_signal"
    )


def intent_score_backfill(
    spark: SparkSession,
    tables: str,
    lake: str | None = None,
    as_of: date = AS_OF,
    since: date | None = None,
) -> DataFrame:
    """Backfill daily scores from ``since`` (default: the first of the month) through ``as_of``."""
    features_zone = open_lake(spark, lake).features
    start_date = since or as_of.replace(day=1)
    score_dates = jobs.backfill_scores(
        *read_tables(spark, tables, *SCORING_TABLES), features_zone, start_date, as_of
    )
    return (
        jobs.intent_scores(features_zone).read(spark, score_dates).drop("model_version")
    )


def intent_mart(
    spark: SparkSession, tables: str, lake: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Store the day's scores with their dimensions, ranked overall, by prefecture and by industry."""
    gold = open_lake(spark, lake).gold
    jobs.build_mart(
        load_scored_companies(spark, tables, as_of),
        read_table(spark, tables, "code_lists"),
        gold,
        as_of,
    )
    return jobs.prospect_mart(gold).read(spark, [as_of])


def top_prospects(spark: SparkSession, tables: str, as_of: date = AS_OF) -> DataFrame:
    """Return the day's top 20 sales prospects, each with a signal to mention in outreach."""
    activities = read_table(spark, tables, "activities")
    return prospects.get_top_prospects(
        load_scored_companies(spark, tables, as_of),
        activities,
        start_of_next_day(as_of),
    )


def target_list(
    spark: SparkSession,
    tables: str,
    as_of: date = AS_OF,
    criteria: prospects.TargetCriteria = METRO_MID_MARKET,
) -> DataFrame:
    """Rank all companies that match the prefecture, size, sector, intent and hiring criteria."""
    code_lists = read_table(spark, tables, "code_lists")
    return prospects.select_targets(
        load_scored_companies(spark, tables, as_of), code_lists, criteria
    )


def intent_movers(spark: SparkSession, tables: str, as_of: date = AS_OF) -> DataFrame:
    """Return companies whose intent score rose or fell by at least 0.1 week over week."""
    companies, activities, headcounts = read_tables(spark, tables, *SCORING_TABLES)
    baseline_date = as_of - timedelta(weeks=1)
    history = intent.compute_score_history(
        companies, activities, headcounts, [baseline_date, as_of]
    )
    return prospects.find_large_score_changes(history, companies, baseline_date, as_of)


def market_segments(spark: SparkSession, tables: str, as_of: date = AS_OF) -> DataFrame:
    """Aggregate addressable market size and intent by region, size segment and sector, with subtotals."""
    return prospects.compute_market_size(
        load_scored_companies(spark, tables, as_of),
        read_table(spark, tables, "code_lists"),
    )
