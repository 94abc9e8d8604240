"""Small DataFrame helpers shared by the storage and operator modules."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins against it are eliminated."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT cast(NULL AS struct<{schema}>) AS row) LIMIT 0"
    )


def listed(spark: SparkSession, column_name: str, values: Sequence) -> DataFrame:
    """Create a single-column DataFrame from a short list of values."""
    return spark.range(0, 1, numPartitions=1).select(
        explode(lit(list(values))).alias(column_name)
    )


def collect_distinct_dates(df: DataFrame, date_col: Column | str) -> list[date]:
    """Collect a column's distinct dates in sorted order. The result size is bounded by date range, not row count.

    Also works for other low-cardinality partition columns, such as a route, a bucket or a 1-based version.
    """
    return sorted(
        value for (value,) in df.select(date_col).distinct().collect() if value
    )


def exclude_existing_keys(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of an already deduplicated ``df`` whose key is not in ``existing_df``.

    Catalyst would push an anti join below the deduplication, where a heavily duplicated row is still a hot key.
    An outer join is not pushed down. Spark cannot broadcast its preserved side, so the existing keys are first
    filtered with a semi join, which avoids shuffling them whenever ``df`` is a small batch.
    """
    matched_keys_df = existing_df.select(*keys).join(
        df.select(*keys), list(keys), "left_semi"
    )
    flagged_df = df.join(
        matched_keys_df.withColumn("_known", lit(True)), list(keys), "left"
    )
    return flagged_df.filter(col("_known").isNull()).select(*df.columns)
