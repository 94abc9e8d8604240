"""Upsert changes into the company dimension, preserving ids and creation timestamps."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, greatest, lit, struct, when

from firmlake.frames import exclude_existing_keys
from firmlake.functions.names import CORPORATE_NUMBER_PATTERN, normalized_name
from firmlake.functions.text import is_non_empty, stable_uuid
from firmlake.operators.ordering import top_per_key
from firmlake.operators.skew import salted_join

# Dimension attributes that a company record can update.
TRACKED_COLUMNS = (
    "company_name",
    "prefecture_code",
    "address",
    "postal_code",
    "industry_code",
    "employee_count",
    "website_url",
)


def row_key() -> Column:
    """Return a dimension row's external key: the corporate number if newly inserted, otherwise the company id."""
    return when(col("last_action") == "inserted", col("corporate_number")).otherwise(
        col("company_id")
    )


def get_latest_per_corporate_number(records: DataFrame) -> DataFrame:
    """Return the latest record with a non-empty company name for each well-formed corporate number."""
    valid = records.filter(
        is_non_empty(col("company_name"))
        & col("corporate_number").rlike(CORPORATE_NUMBER_PATTERN)
    )
    return top_per_key(
        valid, ["corporate_number"], [desc("updated_at"), desc("record_id")]
    )


def get_latest_changes(records: DataFrame) -> DataFrame:
    """Return the latest change per corporate number. Undated records are skipped because they may be stale."""
    latest = get_latest_per_corporate_number(
        records.filter(col("updated_at").isNotNull())
    )
    return latest.select("corporate_number", *TRACKED_COLUMNS, "updated_at")


def initialize_dimension(companies: DataFrame) -> DataFrame:
    """Build the initial dimension from the company master, with every row marked as unchanged."""
    audit_defaults = {
        "last_action": lit("unchanged"),
        "source_updated_at": lit(None).cast("timestamp"),
    }
    return _with_normalized_name(companies.withColumns(audit_defaults))


def compute_upserts(
    dimension: DataFrame, changes: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the updated and inserted dimension rows with the changes applied.

    Nulls never overwrite existing values. Rows store the applied change's timestamp in ``source_updated_at``
    and new ids derive from the corporate number, so the upsert is idempotent: replaying changes yields no rows.
    """
    incoming = changes.select(
        "corporate_number", struct(*TRACKED_COLUMNS, "updated_at").alias("change")
    )
    timestamps = {
        "updated_at": lit(run_time),
        "source_updated_at": col("change.updated_at"),
    }
    existing = dimension.filter(col("corporate_number").isNotNull())

    updated = (
        salted_join(existing, incoming, ["corporate_number"], ["company_id"], "inner")
        .filter(col("change.updated_at") > greatest("updated_at", "source_updated_at"))
        .withColumns(
            {name: coalesce(f"change.{name}", name) for name in TRACKED_COLUMNS}
        )
        .withColumn("last_action", lit("updated"))
    )
    inserted = exclude_existing_keys(
        incoming, existing.select("corporate_number").distinct(), ["corporate_number"]
    ).select(
        "*",
        *(f"change.{name}" for name in TRACKED_COLUMNS),
        stable_uuid(col("corporate_number")).alias("company_id"),
        lit(run_time).alias("created_at"),
        lit("inserted").alias("last_action"),
    )
    upserts = (
        updated.unionByName(inserted, allowMissingColumns=True)
        .withColumns(timestamps)
        .drop("change")
    )
    return _with_normalized_name(upserts)


def _with_normalized_name(companies: DataFrame) -> DataFrame:
    return companies.withColumn(
        "company_name_normalized", normalized_name(col("company_name"))
    )
