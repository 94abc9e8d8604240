"""Enforce serving table constraints in Spark before loading rows into the database."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from firmlake.frames import exclude_existing_keys
from firmlake.functions.json_values import is_json
from firmlake.functions.text import stable_uuid
from firmlake.operators.skew import lookup_join
from firmlake.sources.serving import ServingTable


def conform_to_schema(
    df: DataFrame, table: ServingTable, now: datetime, id_from: Sequence[str] = ()
) -> DataFrame:
    """Select and cast columns to match a serving table's schema, filling nulls with its defaults.

    If ``id_from`` is given, a missing primary key is derived from those columns. Values that fail to cast
    become null, which ``build_violation_checks`` detects in required columns.
    """
    defaults = {
        name: lit(value)
        for name, value in {
            **table.defaults,
            **dict.fromkeys(table.stamps, now),
        }.items()
    }
    if id_from:
        defaults[table.key[0]] = stable_uuid(concat_ws("|", *id_from))
    input_cols = set(df.columns)

    def conform_field(field: StructField) -> Column:
        value = (col(field.name) if field.name in input_cols else lit(None)).try_cast(
            field.dataType
        )
        return (
            coalesce(value, defaults[field.name]) if field.name in defaults else value
        ).alias(field.name)

    return df.select(*map(conform_field, StructType.fromDDL(table.schema)))


def build_violation_checks(table: ServingTable, columns: Sequence[str]) -> list[Column]:
    """Build a check for each constrained column in ``columns`` that yields a violation struct, or null if valid."""

    def build_check(name: str) -> Column:
        value = col(name)
        length = F.length(col(name).cast("string"))
        is_invalid = value.isNull() if name in table.required else lit(False)
        if name in table.max_length:
            is_invalid |= length > table.max_length[name]
        kind = when(value.isNull(), "null").otherwise("too_long")
        details = struct(
            lit(name).alias("column_name"),
            kind.alias("violation"),
            length.alias("value_length"),
        )
        return when(is_invalid, details)

    return [
        build_check(name)
        for name in columns
        if name in table.required or name in table.max_length
    ]


def find_column_violations(
    df: DataFrame, table: ServingTable, id_col: str
) -> DataFrame:
    """Return one row per not-null or maximum length violation."""
    checks = build_violation_checks(table, df.columns)
    invalid_rows = df.filter(coalesce(*checks).isNotNull())
    violations = inline(array_compact(array(*checks)))
    return invalid_rows.select(
        col(id_col).cast("string").alias("row_id"), violations
    ).distinct()


def find_key_collisions(
    df: DataFrame, key_cols: Sequence[str], identity_cols: Sequence[str]
) -> DataFrame:
    """Return the key values shared by multiple rows, ignoring keys that contain nulls.

    Rows that also match on ``identity_cols`` are duplicates. Pass a row id there to avoid reading other columns.
    """
    variant_counts = (
        df.dropna(subset=list(key_cols))
        .groupBy(*dict.fromkeys([*key_cols, *identity_cols]))
        .count()
    )
    return (
        variant_counts.groupBy(*key_cols)
        .agg(F.sum("count").alias("row_count"), count("*").alias("distinct_rows"))
        .filter(col("row_count") > 1)
        .select(
            concat_ws("|", *key_cols).alias("key_value"), "row_count", "distinct_rows"
        )
    )


def find_orphans(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the company ids referenced in ``df`` but missing from ``companies``, with their ``row_count``."""
    referenced = (
        df.filter(col("company_id").isNotNull())
        .groupBy("company_id")
        .agg(count("*").alias("row_count"))
    )
    return exclude_existing_keys(referenced, companies, ["company_id"])


def flag_orphans(
    df: DataFrame, orphans: DataFrame, id_cols: Sequence[str]
) -> DataFrame:
    """Add ``is_orphan`` from the ``find_orphans`` result, which is usually small enough to avoid shuffling ``df``."""
    flags = orphans.select("company_id", lit(True).alias("is_orphan"))
    return lookup_join(df, flags, ["company_id"], id_cols).fillna({"is_orphan": False})


def validate_for_serving(
    df: DataFrame, table: ServingTable, companies: DataFrame | None = None
) -> DataFrame:
    """Deduplicate rows and add ``reject_reason``: the serving table constraint violated, or null if valid.

    ``companies`` enables the foreign key check. On a unique constraint conflict, the lowest primary key is accepted.
    """
    validated = df.distinct().withColumn(
        "_violation", coalesce(*build_violation_checks(table, df.columns))
    )
    reasons = [concat("_violation.violation", lit(": "), "_violation.column_name")]
    if companies is not None:
        validated = flag_orphans(validated, find_orphans(df, companies), table.key)
        reasons.append(when(col("is_orphan"), "unknown: company_id"))
    reasons += [
        when(col(name).isNotNull() & ~is_json(col(name)), f"not_json: {name}")
        for name in table.json
    ]
    validated = validated.select(*df.columns, coalesce(*reasons).alias("reject_reason"))

    primary_key = struct(*table.key)
    for name in table.unique:
        candidates = validated.filter(
            col("reject_reason").isNull() & col(name).isNotNull()
        )
        value_stats = candidates.groupBy(name).agg(
            F.min(primary_key).alias("_holder"), count("*").alias("_rows")
        )
        with_conflicts = lookup_join(
            validated, value_stats.filter(col("_rows") > 1), [name], table.key
        )
        conflict = when(primary_key != col("_holder"), f"duplicate: {name}")
        validated = with_conflicts.select(
            *df.columns, coalesce("reject_reason", conflict).alias("reject_reason")
        )
    return validated
