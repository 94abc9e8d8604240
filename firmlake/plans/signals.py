"""Cleaning and company-level analysis of activity signals and headcounts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firmlake.jobs import signals as jobs
from firmlake.operators import activities, headcounts
from firmlake.plans import AS_OF
from firmlake.sources.lake import open_lake
from firmlake.sources.tables import read_table, read_tables, table_path


def silver_activities(
    spark: SparkSession, tables: str, lake: str | None = None
) -> DataFrame:
    """Normalise raw activities into silver, quarantine invalid rows and return all rows with any reject reason."""
    silver = open_lake(spark, lake).silver
    jobs.publish_activities(
        *read_tables(spark, tables, "activities", "companies"), silver
    )
    rejected = activities.normalize_activities(
        jobs.rejected_activities(silver).read(spark)
    )
    all_activities = (
        jobs.accepted_activities(silver)
        .read(spark)
        .unionByName(rejected, allowMissingColumns=True)
    )
    return all_activities.drop("source_url", "raw_payload", "created_at")


def activity_delta_detection(
    spark: SparkSession, tables: str, lake: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Append the latest new signal per company and type to the gold fact table and return the table's contents."""
    gold = open_lake(spark, lake).gold
    jobs.append_deltas(spark, table_path(tables, "activities"), gold, as_of)
    return jobs.activity_facts(gold).read(spark)


def delta_counts(spark: SparkSession, tables: str, as_of: date = AS_OF) -> DataFrame:
    """Count the new signals of each type found by a delta detection run."""
    return activities.count_deltas(read_table(spark, tables, "activities"), as_of)


def latest_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest activity per company and type, regardless of age."""
    latest = activities.get_latest_per_type(read_table(spark, tables, "activities"))
    return latest.drop("source_url", "raw_payload", "created_at")


def company_timeline(spark: SparkSession, tables: str) -> DataFrame:
    """Return each company's ten most recent activities."""
    return activities.build_timelines(read_table(spark, tables, "activities"))


def hiring_resumed_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Return an alert for each job posting that follows a gap of 60 days or more in the company's postings."""
    return activities.detect_resumed_hiring(
        *read_tables(spark, tables, "activities", "companies")
    )


def hiring_demand(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate hiring volume and salaries by month and role."""
    return activities.aggregate_demand_by_role(read_table(spark, tables, "activities"))


def funding_history(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise each funded company's funding events, total disclosed amount, investors and latest stage."""
    return activities.aggregate_funding(read_table(spark, tables, "activities"))


def employee_trend(
    spark: SparkSession, tables: str, lake: str | None = None
) -> DataFrame:
    """Rebuild the monthly headcount fact table, including the change since the previous observed month."""
    gold = open_lake(spark, lake).gold
    jobs.build_employee_trend(
        *read_tables(spark, tables, "companies", "headcounts"), gold
    )
    return jobs.employee_trend_facts(gold).read(spark)


def employee_growth(spark: SparkSession, tables: str, as_of: date = AS_OF) -> DataFrame:
    """Compute each company's year-over-year headcount growth."""
    companies, observations = read_tables(spark, tables, "companies", "headcounts")
    return headcounts.growth(companies.select("company_id"), observations, as_of)
