"""Clean, deduplicate and validate company records from the raw feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, size, struct, when

from firmlake.functions import rules
from firmlake.functions.text import extract_digits, empty_to_null
from firmlake.operators.enrichment import normalize_companies, prefecture_of_address
from firmlake.operators.ordering import top_per_key
from firmlake.operators.resolution import entity_key
from firmlake.sources.files import checkpoint_dataframe

_SHARED_COLUMNS = (
    "dt",
    "company_name",
    "corporate_number",
    "address",
    "employee_count",
)


def standardize_crawl_items(items: DataFrame) -> DataFrame:
    """Map crawl items to the ``cleanse`` input schema, using the crawl timestamp as ``updated_at``."""
    return items.select(
        lit("crawl").alias("origin"),
        col("fetch_id").alias("origin_id"),
        *_SHARED_COLUMNS,
        col("crawl_timestamp").alias("updated_at"),
        lit(None).cast("string").alias("postal_code"),
        lit(None).cast("string").alias("industry_code"),
    )


def standardize_registry_records(records: DataFrame) -> DataFrame:
    """Map successfully parsed registry records to the ``cleanse`` input schema."""
    return records.filter(col("status") == "parsed").select(
        lit("registry").alias("origin"),
        col("line_id").alias("origin_id"),
        *_SHARED_COLUMNS,
        "updated_at",
        "postal_code",
        "industry_code",
    )


def cleanse(
    records: DataFrame, code_lists: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Normalize each record and assign a ``status``: published, superseded or quarantined.

    Also adds the ``raw`` values, ``errors``, ``prefecture_code`` and the ``entity`` key. Deduplication is
    scoped to the ``within`` columns. A corporate number with no digits is flagged as an error and set to
    null, because an empty string would merge all such companies into one entity.
    """
    raw_number = col("raw.corporate_number")
    errors = rules.build_error_array(
        rules.name_error(col("company_name")),
        rules.number_error(raw_number, cleaned=extract_digits(raw_number)),
        rules.postal_error(col("postal_code")),
        rules.validate_headcount(col("employee_count")),
    )
    cleaned = checkpoint_dataframe(
        normalize_companies(
            records.withColumn(
                "raw", struct("company_name", "corporate_number", "address")
            )
        )
        .withColumn("corporate_number", empty_to_null(col("corporate_number")))
        .withColumn(
            "prefecture_code", prefecture_of_address(col("address"), code_lists)
        )
        .withColumns({"errors": errors, "entity": entity_key(col("company_name"))})
    )
    precedence = [
        desc("updated_at"),
        desc(col("origin") == "registry"),
        desc("origin_id"),
    ]
    latest = top_per_key(cleaned, [*within, "entity"], precedence)
    latest = latest.select("origin", "origin_id", lit(True).alias("survives"))
    status = (
        when(size("errors") > 0, "quarantined")
        .when(col("survives"), "published")
        .otherwise("superseded")
    )
    # Join on row id rather than entity to avoid skew from companies with many records.
    return (
        cleaned.join(latest, ["origin", "origin_id"], "left")
        .withColumn("status", status)
        .drop("survives")
    )
