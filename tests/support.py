"""Helpers for building small test inputs and comparing results."""

import json
from collections import Counter
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmlake.operators import similarity, skew
from firmlake.sources.tables import SCHEMAS, table_path

DAY = date(2026, 6, 30)


def at(text):
    """Parse ``MM-DD`` and an optional time into a UTC timestamp in 2026."""
    return datetime.fromisoformat(f"2026-{text}").replace(tzinfo=UTC)


def to_mojibake(text):
    """Simulate mojibake by decoding the text's UTF-8 bytes as Latin-1."""
    return text.encode().decode("latin-1")


def force_large_data_paths(monkeypatch):
    """Lower thresholds so that small inputs exercise the hot-key and non-broadcast join code paths."""
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 2)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(similarity, "_COMMON_COUNT", 3)


def make_arrow_table(schema, rows):
    """Build an Arrow table from a DDL schema and tuple or dict rows. Missing dict keys become nulls."""
    spark_schema = StructType.fromDDL(schema)
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    unknown_columns = {name for record in records for name in record} - set(
        spark_schema.names
    )
    assert not unknown_columns, f"no such columns: {unknown_columns}"
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def values(df, *columns):
    """Collect sorted rows (nulls first) as tuples, or as scalars if exactly one column is requested."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def apply_column_function(spark, function, inputs, data_type="string"):
    """Apply a column function to each input and return the results in input order."""
    df = make_df(spark, f"position int, value {data_type}", enumerate(inputs))
    results = df.select("position", function(col("value")).alias("result")).toArrow()
    return results.sort_by("position")["result"].to_pylist()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(tables_dir, query):
    """Run a DuckDB query against the Parquet tables in ``tables_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(tables_dir, name))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables contain the same rows, including duplicates, in any order.

    Floats are compared to 12 significant digits, and payloads as parsed JSON.
    """
    assert actual.column_names == expected.column_names
    actual_counts, expected_counts = (
        Counter(map(_normalise_value, table.to_pylist()))
        for table in (actual, expected)
    )
    assert (
        actual_counts == expected_counts
    ), f"unexpected {list(actual_counts - expected_counts)[:3]}, missing {list(expected_counts - actual_counts)[:3]}"


def _normalise_value(value):
    if isinstance(value, dict):
        return tuple(
            (key, _normalise_value(_parse_payload(key, item)))
            for key, item in value.items()
        )
    if isinstance(value, list):
        return tuple(map(_normalise_value, value))
    return f"{value:.12g}" if isinstance(value, float) else value


def _parse_payload(column, value):
    return json.loads(value) if column == "payload" and value else value
