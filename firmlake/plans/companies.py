"""The company master: cleansing, enrichment, entity resolution and search."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, map_entries, sort_array

from firmlake.functions.times import start_of_next_day
from firmlake.jobs import companies as jobs
from firmlake.jobs import landing, merging
from firmlake.operators import contacts, dimension, enrichment, prospects, resolution
from firmlake.plans import AS_OF
from firmlake.plans._inputs import publish_gold_feed
from firmlake.sources.lake import open_lake
from firmlake.sources.tables import read_table, read_tables, table_path

# One search term per input style: kanji, katakana, upper-case Latin, half-width kana and a full name.
SEARCH_TERMS = ("物流", "テック", "LABS", "ｷｬﾋﾟﾀﾙ", "蒼凪システム")


def silver_cleansing(
    spark: SparkSession, tables: str, lake: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Land crawl and registry data, merge it into silver companies, and return each source record with its status."""
    zones = open_lake(spark, lake)
    crawl_pages, registry_lines, code_lists = read_tables(
        spark, tables, "crawl_pages", "registry_lines", "code_lists"
    )
    landing.land_crawl(crawl_pages, zones.bronze)
    landing.land_registry(registry_lines, zones.bronze)
    cleansed = jobs.cleanse_companies(code_lists, zones.bronze, zones.silver, as_of)
    cleaned_columns = [
        "company_name",
        "corporate_number",
        "prefecture_code",
        "employee_count",
        "updated_at",
    ]
    return cleansed.select("origin", "origin_id", *cleaned_columns, "status")


def company_enrichment(spark: SparkSession, tables: str) -> DataFrame:
    """Normalise company records and add size segment and region, both as columns and in the sorted attributes."""
    enriched = enrichment.enrich_companies(read_table(spark, tables, "company_records"))
    sorted_attributes = sort_array(map_entries("attributes")).alias("attributes")
    cleaned_columns = ["company_name", "corporate_number", "address"]
    return enriched.select(
        "record_id", *cleaned_columns, "size_segment", "region", sorted_attributes
    ).distinct()


def entity_resolution(
    spark: SparkSession, tables: str, lake: str | None = None
) -> DataFrame:
    """Overwrite the gold table with the latest record per corporate number, falling back to name and prefecture."""
    gold_path = f"{open_lake(spark, lake).gold}/resolved_companies"
    jobs.resolve_to_gold(spark, table_path(tables, "company_records"), gold_path)
    resolved = jobs.resolved_companies(gold_path).read(spark)
    return resolved.drop(
        "prefecture", "website_url", "business_description", "attributes", "ingested_at"
    )


def gold_dimensional_model(
    spark: SparkSession, tables: str, lake: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Upsert the latest records into the company dimension and return every company with its merge action."""
    gold = open_lake(spark, lake).gold
    jobs.merge_into_dimension(
        *read_tables(spark, tables, "companies", "company_records"),
        gold,
        start_of_next_day(as_of),
    )
    return (
        jobs.company_dimension(gold)
        .read(spark)
        .select(
            col("last_action").alias("action"),
            dimension.row_key().alias("row_key"),
            "company_id",
            "corporate_number",
            "company_name",
            "company_name_normalized",
            *dimension.TRACKED_COLUMNS[1:],
            "created_at",
            "updated_at",
        )
    )


def gold_change_feed(
    spark: SparkSession,
    tables: str,
    lake: str | None = None,
    as_of: date = AS_OF,
    after_version: int = 1,
) -> DataFrame:
    """Publish the day's gold data and return companies whose attributes or scores changed after ``after_version``."""
    return publish_gold_feed(
        spark, tables, open_lake(spark, lake).gold, as_of
    ).changes_after(spark, after_version)


def merge_duplicate_companies(
    spark: SparkSession, tables: str, lake: str | None = None
) -> DataFrame:
    """Merge duplicate companies, reassign their fact rows, and return survivor IDs and post-merge row counts."""
    zones = open_lake(spark, lake)
    master, activities, headcounts = read_tables(
        spark, tables, "companies", "activities", "headcounts"
    )
    raw_contacts, opt_outs = read_tables(spark, tables, "contacts", "opt_outs")
    contactable = contacts.exclude_opt_outs(
        contacts.clean_contacts(raw_contacts), opt_outs
    )
    merges = merging.merge_company_master(
        master,
        zones,
        activities=activities,
        headcounts=headcounts,
        contacts=contactable,
    )
    survivor_id = coalesce("survivor_id", "company_id")
    is_merged = col("survivor_id").isNotNull()
    report = master.join(merges, "company_id", "left").select(
        "company_id", survivor_id, is_merged
    )
    report = report.toDF("company_id", "survivor_id", "merged")
    count_columns = {
        "activities": "activity_rows",
        "headcounts": "headcount_rows",
        "contacts": "contact_rows",
    }
    for table_name, column in count_columns.items():
        fact_df = merging.merged_table(zones.gold, table_name).read(spark)
        report = report.join(
            fact_df.groupBy("company_id").agg(count("*").alias(column)),
            "company_id",
            "left",
        )
    return report.fillna(0)


def resolution_lineage(spark: SparkSession, tables: str) -> DataFrame:
    """Map every record to its surviving record, as an audit trail for entity resolution."""
    return resolution.trace_lineage(read_table(spark, tables, "company_records"))


def entity_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster records transitively by corporate number or name, linking records with and without a number."""
    return resolution.cluster_entities(read_table(spark, tables, "company_records"))


def golden_records(spark: SparkSession, tables: str) -> DataFrame:
    """Build one golden record per entity from the latest non-empty value of each field."""
    return resolution.merge_entities(
        read_table(spark, tables, "company_records"), dimension.TRACKED_COLUMNS
    )


def name_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise the spelling variants of each normalised name to show where exact matching splits a company."""
    return resolution.summarize_name_variants(
        read_table(spark, tables, "company_records")
    )


def company_change_history(spark: SparkSession, tables: str) -> DataFrame:
    """Build an SCD Type 2 history of each company's name, address and headcount, with validity periods."""
    return resolution.build_change_history(read_table(spark, tables, "company_records"))


def fuzzy_duplicate_companies(spark: SparkSession, tables: str) -> DataFrame:
    """Find likely duplicate pairs in the company master by name similarity."""
    return resolution.likely_duplicates(read_table(spark, tables, "companies"))


def name_search(
    spark: SparkSession, tables: str, terms: Sequence[str] = SEARCH_TERMS
) -> DataFrame:
    """Return the top 20 companies for each search term, matched by substring or trigram similarity."""
    return prospects.search_names(read_table(spark, tables, "companies"), terms)
