"""Validate company records, measure the pass rate of batches, and correct recoverable errors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    regexp_replace,
    regexp_substr,
    size,
    try_divide,
    when,
)

from firmlake.functions import rules
from firmlake.functions.names import number_key
from firmlake.functions.text import extract_normalized_digits, is_non_empty
from firmlake.operators.skew import salted_join


class QualityGateError(ValueError):
    """Raised when a batch of records is below the required pass rate."""


def rule_errors() -> dict[str, Column]:
    """Return the error message expression for each validation rule, in reporting order."""
    return {
        "name": rules.name_error(col("company_name")),
        "number": rules.number_error(col("corporate_number")),
        "postal": rules.postal_error(col("postal_code")),
        "headcount": rules.validate_headcount(col("employee_count")),
    }


def with_errors(records: DataFrame) -> DataFrame:
    """Add an ``errors`` array with the message of every rule that the record fails."""
    return records.withColumn(
        "errors", rules.build_error_array(*rule_errors().values())
    )


def is_valid() -> Column:
    """Check whether a record passes every validation rule."""
    return coalesce(*rule_errors().values()).isNull()


def failing_records(records: DataFrame) -> DataFrame:
    """Return the distinct records that fail validation, with their source and errors."""
    return (
        with_errors(records.filter(~is_valid()))
        .select("record_id", "source", "errors")
        .distinct()
    )


def pass_rate_columns(
    passed: Column, min_pass_rate: float = rules.MIN_PASS_RATE
) -> list[Column]:
    """Build the aggregates ``total``, ``passed``, ``pass_rate`` and ``ok``. Empty input has a pass rate of 0."""
    rate = coalesce(try_divide(count_if(passed), count("*")), lit(0.0))
    return [
        count("*").alias("total"),
        count_if(passed).alias("passed"),
        rate.alias("pass_rate"),
        (rate >= min_pass_rate).alias("ok"),
    ]


def summarize_validation(
    records: DataFrame,
    batch_keys: Sequence[str] = (),
    min_pass_rate: float = rules.MIN_PASS_RATE,
) -> DataFrame:
    """Compute the pass rate and per-rule failure counts over distinct records, grouped by ``batch_keys`` if given."""
    failure_flags = {rule: error.isNotNull() for rule, error in rule_errors().items()}
    results = (
        records.withColumns(failure_flags)
        .select("record_id", *batch_keys, *failure_flags)
        .distinct()
    )
    failure_counts = [count_if(rule).alias(f"{rule}_errors") for rule in failure_flags]
    return results.groupBy(*batch_keys).agg(
        *pass_rate_columns(~greatest(*failure_flags), min_pass_rate), *failure_counts
    )


def enforce_quality_gate(summary: DataFrame, batch_keys: Sequence[str] = ()) -> None:
    """Raise ``QualityGateError`` for the failing batch with the lowest pass rate. An empty batch never fails."""
    worst_batch = (
        summary.filter(~col("ok") & (col("total") > 0))
        .orderBy("pass_rate", *batch_keys)
        .first()
    )
    if worst_batch:
        batch_label = (
            ", ".join(f"{column}={worst_batch[column]}" for column in batch_keys)
            or "all records"
        )
        raise QualityGateError(
            f"pass rate {worst_batch.pass_rate:.2%} ({worst_batch.passed} of {worst_batch.total}) for {batch_label}"
        )


def correct_records(records: DataFrame) -> DataFrame:
    """Apply safe corrections: normalise corporate numbers and postal codes, and set negative headcounts to null."""
    postal_digits = regexp_substr(
        extract_normalized_digits(col("postal_code")), lit(r"\A[0-9]{7}\z")
    )
    return records.withColumns(
        {
            "corporate_number": coalesce(
                number_key(col("corporate_number")), "corporate_number"
            ),
            "postal_code": coalesce(
                regexp_replace(postal_digits, r"\A...", "$0-"), "postal_code"
            ),
            "employee_count": when(col("employee_count") >= 0, col("employee_count")),
        }
    )


def revalidate_quarantined(quarantined: DataFrame, published: DataFrame) -> DataFrame:
    """Correct and revalidate quarantined records, adding ``errors`` and a ``status``.

    The status is ``still_invalid`` if errors remain, ``skipped`` if a published record with the same corporate
    number was ingested later, and ``recovered`` otherwise.
    """
    with_number = published.filter(is_non_empty(col("corporate_number")))
    latest_ingestion = with_number.groupBy("corporate_number").agg(
        F.max("ingested_at").alias("newest")
    )
    status = (
        when(size("errors") > 0, "still_invalid")
        .when(col("newest") > col("ingested_at"), "skipped")
        .otherwise("recovered")
    )
    joined = salted_join(
        with_errors(correct_records(quarantined)),
        latest_ingestion,
        ["corporate_number"],
        ["record_id"],
    )
    return joined.withColumn("status", status).drop("newest")
