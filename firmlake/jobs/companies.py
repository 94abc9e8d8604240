"""Build the silver and gold company tables from raw source records."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from firmlake.jobs.landing import crawl_items, read_registry
from firmlake.operators.cleansing import (
    cleanse,
    standardize_crawl_items,
    standardize_registry_records,
)
from firmlake.operators.dimension import (
    compute_upserts,
    initialize_dimension,
    get_latest_changes,
)
from firmlake.operators.resolution import resolve_entities
from firmlake.sources import serving, tables
from firmlake.sources.files import checkpoint_dataframe
from firmlake.sources.lake import Dataset, KeyedTable

CLEANSING_JOB = "cleansing"
CLEAN_COMPANIES_SCHEMA = """
    origin string, origin_id bigint, company_name string, corporate_number string, prefecture_code string,
    address string, postal_code string, industry_code string, employee_count int, updated_at timestamp, dt date"""
QUARANTINED_COMPANIES_SCHEMA = """
    origin string, origin_id bigint, raw struct<company_name:string,corporate_number:string,address:string>,
    postal_code string, industry_code string, employee_count int, updated_at timestamp, errors array<string>,
    dt date"""


def clean_companies(silver: str, job: str = CLEANSING_JOB) -> Dataset:
    """Return the dataset of cleansed, deduplicated company records, partitioned by job and run date."""
    return Dataset(f"{silver}/companies/job={job}", CLEAN_COMPANIES_SCHEMA, ("dt",))


def held_sightings(silver: str, job: str = CLEANSING_JOB) -> Dataset:
    """Return a job's quarantine dataset of invalid records with raw values and errors, partitioned by run date."""
    return Dataset(
        f"{silver}/quarantine/companies/job={job}",
        QUARANTINED_COMPANIES_SCHEMA,
        ("dt",),
    )


def resolved_companies(path: str) -> Dataset:
    """Return the dataset holding the latest record per entity, partitioned by prefecture."""
    return Dataset(path, tables.COMPANY_RECORDS, ("prefecture_code",))


def company_dimension(gold: str) -> KeyedTable:
    """Return the company dimension used for serving. ``last_action`` is the type of each row's latest change."""
    schema = (
        f"{serving.COMPANIES.schema}, source_updated_at timestamp, last_action string"
    )
    return KeyedTable(f"{gold}/dim_company", schema, ("company_id",))


def cleanse_companies(
    code_lists: DataFrame,
    bronze: str,
    silver: str,
    run_date: date,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Cleanse the bronze crawl and registry records for ``days`` (default: all) into silver under ``run_date``.

    Returns every record with its status.
    """
    spark = code_lists.sparkSession
    source_records = standardize_crawl_items(
        crawl_items(bronze).read(spark, days)
    ).unionByName(standardize_registry_records(read_registry(spark, bronze, days)))
    return write_cleansed_companies(
        cleanse(source_records.withColumn("dt", lit(run_date)), code_lists),
        silver,
        [run_date],
    )


def write_cleansed_companies(
    cleansed: DataFrame,
    silver: str,
    run_dates: Sequence[date],
    job: str = CLEANSING_JOB,
) -> DataFrame:
    """Overwrite a job's silver and quarantine partitions for ``run_dates`` and return the checkpointed rows."""
    cleansed = checkpoint_dataframe(cleansed)
    held_sightings(silver, job).replace_days(
        cleansed.filter(col("status") == "quarantined"), run_dates
    )
    clean_companies(silver, job).replace_days(
        cleansed.filter(col("status") == "published"), run_dates
    )
    return cleansed


def read_clean_records(spark: SparkSession, silver: str, run_date: date) -> DataFrame:
    """Read one run's cleansed companies in the schema expected by ``merge_into_dimension``."""
    published = clean_companies(silver).read(spark, [run_date])
    return published.withColumns(
        {"record_id": col("origin_id"), "website_url": lit(None).cast("string")}
    )


def resolve_to_gold(spark: SparkSession, silver_path: str, gold_path: str) -> None:
    """Run entity resolution on the company records at ``silver_path`` and overwrite the table at ``gold_path``."""
    records = spark.read.schema(tables.COMPANY_RECORDS).parquet(silver_path)
    resolved_companies(gold_path).overwrite(resolve_entities(records))


def merge_into_dimension(
    companies: DataFrame, records: DataFrame, gold: str, run_time: datetime
) -> None:
    """Upsert the latest company records into the dimension, initializing it from ``companies`` on the first run."""
    spark = records.sparkSession
    dimension = company_dimension(gold)
    if not dimension.exists(spark):
        dimension.replace(initialize_dimension(companies))
    dimension.upsert(
        compute_upserts(dimension.read(spark), get_latest_changes(records), run_time)
    )
