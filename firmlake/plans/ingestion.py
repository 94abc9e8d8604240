"""Crawl and company registry ingestion, crawl monitoring and frontier planning."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from firmlake.frames import collect_distinct_dates
from firmlake.functions.times import utc_day
from firmlake.jobs import landing
from firmlake.jobs.daily import DailyRun
from firmlake.operators import pages, registry
from firmlake.sources.lake import open_lake
from firmlake.sources.tables import read_table, read_tables


def crawl_corporate_sites(
    spark: SparkSession,
    tables: str,
    lake: str | None = None,
    selectors: pages.ProfileSelectors = pages.ProfileSelectors(),
    shift_jis: str = "shift_jis",
) -> DataFrame:
    """Extract a company profile from every fetched page, land the profiles in bronze, and read them back."""
    bronze = open_lake(spark, lake).bronze
    landing.land_crawl(
        read_table(spark, tables, "crawl_pages"), bronze, selectors, shift_jis
    )
    return landing.crawl_items(bronze).read(spark)


def crawl_yield(spark: SparkSession, tables: str) -> DataFrame:
    """Compute hourly fetch volume and per-selector fill rates to detect outages and drift."""
    return pages.compute_field_fill_rates(
        pages.extract_profiles(read_table(spark, tables, "crawl_pages"))
    )


def ingest_government_master(
    spark: SparkSession, tables: str, lake: str | None = None
) -> DataFrame:
    """Ingest the company registry feed and return typed records, including malformed lines."""
    zones = open_lake(spark, lake)
    records = landing.ingest_registry(
        read_table(spark, tables, "registry_lines"), zones.bronze, zones.silver
    )
    return records.select("line_id", "dt", "status", *registry.FIELDS)


def daily_run(
    spark: SparkSession,
    tables: str,
    lake: str | None = None,
    run_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Process each day's crawl through bronze, silver, the quality gate and gold; return one audit record per day."""
    crawl_pages, code_lists = read_tables(spark, tables, "crawl_pages", "code_lists")
    dates = run_dates or collect_distinct_dates(crawl_pages, utc_day(col("fetched_at")))
    return DailyRun(crawl_pages, code_lists, open_lake(spark, lake)).run(dates)


def seed_frontier(spark: SparkSession, tables: str) -> DataFrame:
    """Return the distinct seed URLs across all crawl runs, with occurrence counts and first and last run times."""
    return pages.start_urls(read_table(spark, tables, "crawl_runs"))


def link_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Build the company link graph as edges between absolute URLs, using each page's latest fetch."""
    return pages.build_link_graph(read_table(spark, tables, "crawl_pages"))


def link_frontier(spark: SparkSession, tables: str) -> DataFrame:
    """Return all URLs reachable from the seed URLs, with their crawl depth and fetch status."""
    return pages.find_reachable_urls(
        *read_tables(spark, tables, "crawl_runs", "crawl_pages")
    )


def page_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise how often each page changed between crawls and when it last changed."""
    return pages.summarize_page_changes(read_table(spark, tables, "crawl_pages"))
