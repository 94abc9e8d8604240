"""Ingest raw feeds into the bronze layer as gzipped JSON Lines."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from firmlake.frames import collect_distinct_dates
from firmlake.functions.json_values import is_json_object
from firmlake.functions.times import utc_day
from firmlake.operators.pages import ProfileSelectors, extract_profiles
from firmlake.operators.registry import parse_lines
from firmlake.operators.skew import lookup_join
from firmlake.sources import tables
from firmlake.sources.files import exists, materialized
from firmlake.sources.lake import Dataset

CRAWL_ITEMS_SCHEMA = """
    fetch_id bigint, source string, crawl_url string, crawl_timestamp timestamp, content_hash string,
    company_name string, corporate_number string, address string, employee_count int,
    business_description string, raw_html_length int, dt date, hour string"""
LANDED_LINES_SCHEMA = f"{tables.REGISTRY_LINES}, dt date"


def crawl_items(bronze: str) -> Dataset:
    """Return the dataset of profiles extracted from crawled pages, partitioned by fetch date and hour."""
    return Dataset(
        f"{bronze}/crawl/corporate_sites",
        CRAWL_ITEMS_SCHEMA,
        ("dt", "hour"),
        format="json",
    )


def register_lines(bronze: str) -> Dataset:
    """Return the dataset of raw, unmodified registry lines, partitioned by date."""
    return Dataset(
        f"{bronze}/api/company_register", LANDED_LINES_SCHEMA, ("dt",), format="json"
    )


def malformed_lines(silver: str) -> Dataset:
    """Return the quarantine dataset of registry lines that are not a single JSON object."""
    return Dataset(f"{silver}/quarantine/register_lines", LANDED_LINES_SCHEMA, ("dt",))


def land_crawl(
    pages: DataFrame,
    bronze: str,
    selectors: ProfileSelectors = ProfileSelectors(),
    shift_jis: str = "shift_jis",
) -> None:
    """Extract a profile from each new page and append it to bronze. Previously ingested pages are not parsed."""
    spark = pages.sparkSession
    target = crawl_items(bronze)
    if exists(spark, target.path):
        existing_ids = target.read(
            spark, collect_distinct_dates(pages, utc_day(col("fetched_at")))
        ).select("fetch_id")
        pages = materialized(
            lookup_join(pages, existing_ids, ["fetch_id"], ["fetch_id"], "left_anti")
        )
    target.append(extract_profiles(pages, selectors, shift_jis))


def land_registry(lines: DataFrame, bronze: str) -> list[date]:
    """Write complete daily registry batches to bronze, overwriting their partitions, and return the dates."""
    dated_lines = lines.withColumn("dt", utc_day(col("landed_at")))
    days = collect_distinct_dates(dated_lines, "dt")
    register_lines(bronze).replace_days(dated_lines, days)
    return days


def read_registry(
    spark: SparkSession, bronze: str, days: Iterable[date] | None = None
) -> DataFrame:
    """Read the bronze registry lines for ``days`` (default: all) and parse them into typed columns."""
    return parse_lines(register_lines(bronze).read(spark, days))


def ingest_registry(lines: DataFrame, bronze: str, silver: str) -> DataFrame:
    """Ingest registry batches, quarantine malformed lines and return the batches parsed as in ``read_registry``."""
    days = land_registry(lines, bronze)
    bronze_lines = register_lines(bronze).read(lines.sparkSession, days)
    malformed_lines(silver).replace_days(
        bronze_lines.filter(~is_json_object(col("raw_line"))), days
    )
    return parse_lines(bronze_lines)
