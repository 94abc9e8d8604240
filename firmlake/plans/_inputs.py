"""Intermediate results shared by plans in several modules."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from firmlake.functions.times import start_of_next_day
from firmlake.jobs.changes import ChangeFeed
from firmlake.jobs.companies import company_dimension, merge_into_dimension
from firmlake.operators.deals import (
    extract_deal_events,
    with_features_at_opening,
    aggregate_deal_events,
)
from firmlake.operators.dimension import initialize_dimension
from firmlake.operators.intent import score_companies
from firmlake.sources.tables import read_table, read_tables

SCORING_TABLES = ("companies", "activities", "headcounts")


def load_scored_companies(
    spark: SparkSession, tables_dir: str, as_of: date
) -> DataFrame:
    """Load the company master with each company's features and scores as of the given date."""
    return score_companies(*read_tables(spark, tables_dir, *SCORING_TABLES), as_of)


def load_current_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the current state of each deal from its CRM webhook events."""
    crm_events, companies = read_tables(spark, tables_dir, "crm_events", "companies")
    return aggregate_deal_events(extract_deal_events(crm_events), companies)


def load_deals_with_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the deals linked to a company, with the company's features as of the day before each deal opened."""
    return with_features_at_opening(
        load_current_deals(spark, tables_dir),
        *read_tables(spark, tables_dir, "activities", "headcounts")
    )


def publish_gold_feed(
    spark: SparkSession, tables_dir: str, gold_path: str, as_of: date
) -> ChangeFeed:
    """Run the daily gold update and return its change feed, seeding a new feed with the previous day's scored master."""
    feed, (companies, *signals) = ChangeFeed(gold_path), read_tables(
        spark, tables_dir, *SCORING_TABLES
    )
    if not feed.latest_version(spark):
        feed.publish(
            score_companies(
                initialize_dimension(companies), *signals, as_of - timedelta(days=1)
            )
        )
    merge_into_dimension(
        companies,
        read_table(spark, tables_dir, "company_records"),
        gold_path,
        start_of_next_day(as_of),
    )
    feed.publish(
        score_companies(company_dimension(gold_path).read(spark), *signals, as_of)
    )
    return feed
