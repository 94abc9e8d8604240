"""Constraint checks and data loading for the relational serving store."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from firmlake.functions.times import start_of_next_day
from firmlake.jobs.serving import publish
from firmlake.operators.constraints import (
    conform_to_schema,
    find_column_violations,
    find_key_collisions,
    find_orphans,
)
from firmlake.operators.dimension import get_latest_per_corporate_number
from firmlake.operators.registry import parse_lines
from firmlake.plans import AS_OF
from firmlake.sources import serving
from firmlake.sources.files import qualify_path
from firmlake.sources.lake import open_lake
from firmlake.sources.tables import read_table, read_tables

# Input table -> (row ID column, target serving table).
SERVING_TARGETS = {
    "companies": ("company_id", serving.COMPANIES),
    "company_records": ("record_id", serving.COMPANIES),
    "activities": ("activity_id", serving.ACTIVITIES),
    "ai_summaries": ("company_id", serving.AI_SUMMARIES),
}
# Input table -> (serving key columns, columns that distinguish rows sharing a key).
SERVING_KEYS = {
    "companies": (["corporate_number"], ["company_id"]),
    "company_records": (["corporate_number"], ["record_id"]),
    "activities": (["activity_id"], ["activity_id"]),
    "headcounts": (["company_id", "observed_on"], ["employee_count"]),
}
DEPENDENT_TABLES = ("activities", "headcounts", "contacts", "ai_summaries")


def conformed_register(
    spark: SparkSession, tables: str, as_of: date = AS_OF
) -> DataFrame:
    """Conform the latest registry record per corporate number to the serving schema, with a stable ID and defaults."""
    records = parse_lines(
        read_table(spark, tables, "registry_lines")
    ).withColumnRenamed("line_id", "record_id")
    return conform_to_schema(
        get_latest_per_corporate_number(records),
        serving.COMPANIES,
        start_of_next_day(as_of),
        id_from=["corporate_number"],
    )


def column_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Find values that violate the serving schema's NOT NULL or maximum length constraints."""
    return _union_findings(
        {
            name: find_column_violations(
                read_table(spark, tables, name), target_table, row_id
            )
            for name, (row_id, target_table) in SERVING_TARGETS.items()
        }
    )


def key_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Find primary and unique key violations, distinguishing duplicate rows from conflicting ones."""
    return _union_findings(
        {
            name: find_key_collisions(read_table(spark, tables, name), *columns)
            for name, columns in SERVING_KEYS.items()
        }
    )


def orphan_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Find company IDs referenced by facts, contacts or summaries but missing from the company master."""
    companies = read_table(spark, tables, "companies")
    return _union_findings(
        {
            name: find_orphans(read_table(spark, tables, name), companies)
            for name in DEPENDENT_TABLES
        }
    )


def publish_serving_store(
    spark: SparkSession,
    tables: str,
    lake: str | None = None,
    store: serving.ServingStore | None = None,
) -> DataFrame:
    """Upsert companies, activities and summaries into the serving store, by default a SQLite file in the lake."""
    ops = open_lake(spark, lake).ops
    companies, activities, summaries = read_tables(
        spark, tables, "companies", "activities", "ai_summaries"
    )
    store = store or serving.ServingStore.sqlite(
        qualify_path(spark, f"{ops}/serving.db")
    )
    return publish(store, ops, companies, activities=activities, ai_summaries=summaries)


def _union_findings(findings_by_table: Mapping[str, DataFrame]) -> DataFrame:
    labelled_dfs = [
        df.select(lit(name).alias("table_name"), "*")
        for name, df in findings_by_table.items()
    ]
    return reduce(DataFrame.union, labelled_dfs)
