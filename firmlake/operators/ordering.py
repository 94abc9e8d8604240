"""Skew-resistant ranking and window operators that avoid sending an entire key or table to a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from firmlake.operators.skew import lookup_join
from firmlake.sources.files import checkpoint_dataframe

Keys = Sequence[Column | str]

# Spark only pushes a window rank limit down to the map side up to this threshold.
MAX_TOP = 1000


def top_per_key(
    df: DataFrame,
    keys: Keys,
    order_by: Keys,
    count: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the top ``count`` rows per key, with their row number in ``rank_col`` if given.

    Spark plans this with a partial ``WindowGroupLimit``: each map task keeps ``count`` rows per key before
    the shuffle, which limits the data shuffled for hot keys.
    """
    if not 1 <= count <= MAX_TOP:
        raise ValueError(f"count must be from 1 to {MAX_TOP}, got {count}")
    output_col = rank_col or "_rank"
    ranked = df.withColumn(
        output_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(output_col) <= count).drop("_rank")


def with_lag(
    df: DataFrame,
    keys: Keys,
    order_by: Keys,
    bucket_col: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the previous row's ``value_col`` within each key as ``output_col``, or null for the first row.

    ``bucket_col`` must split each key's ordered rows into contiguous buckets, such as hours, which are windowed
    separately. Only each bucket's first and last rows go to a single task, to compute the lag across boundaries.
    """
    bucket_window = Window.partitionBy(*keys, bucket_col).orderBy(*order_by)
    lagged = df.withColumns(
        {
            output_col: lag(value_col).over(bucket_window),
            "_opens": lag(bucket_col).over(bucket_window).isNull(),
            "_closes": lead(bucket_col).over(bucket_window).isNull(),
        }
    )
    interior_bucket = when(~col("_opens") & ~col("_closes"), col(bucket_col))
    boundary_window = Window.partitionBy(*keys, interior_bucket).orderBy(*order_by)
    previous_value = when(
        col("_opens"), lag(value_col).over(boundary_window)
    ).otherwise(col(output_col))
    return lagged.withColumn(output_col, previous_value).drop("_opens", "_closes")


def with_row_number(
    df: DataFrame, keys: Keys, order_by: Keys, bucket_col: str, output_col: str
) -> DataFrame:
    """Add the 1-based row number within each key as ``output_col``. See ``with_lag`` for ``bucket_col``."""
    bucket_window = Window.partitionBy(*keys, bucket_col).orderBy(*order_by)
    numbered = df.withColumns(
        {
            output_col: F.row_number().over(bucket_window),
            "_closes": lead(bucket_col).over(bucket_window).isNull(),
        }
    )
    # A bucket's last row number is its size, so a running sum over only those rows gives the bucket offsets.
    offset_window = Window.partitionBy(
        *keys, when(~col("_closes"), col(bucket_col))
    ).orderBy(*order_by)
    running_total = F.sum(output_col).over(
        offset_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offsets = numbered.withColumn(
        "_offset", when(col("_closes"), running_total - col(output_col))
    )
    row_number = col(output_col) + F.max("_offset").over(
        Window.partitionBy(*keys, bucket_col)
    )
    return offsets.withColumn(output_col, row_number).drop("_closes", "_offset")


def with_global_row_number(df: DataFrame, order_by: Keys, output_col: str) -> DataFrame:
    """Add a 1-based global row number by sorting range partitions in parallel and offsetting each one.

    ``order_by`` must define a total order.
    """
    sorted_df = checkpoint_dataframe(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    # One row per shuffle partition, regardless of table size.
    partition_stats = sorted_df.groupBy("_range").agg(
        F.count("*").alias("size"), F.max("_serial").alias("last")
    )
    offset = F.sum("size").over(Window.orderBy("_range")) - col("last")
    offsets = broadcast(partition_stats.select("_range", offset.alias("_shift")))
    return sorted_df.join(offsets, "_range").select(
        *df.columns, (col("_serial") + col("_shift")).alias(output_col)
    )


def with_score_ranks(
    df: DataFrame, id_col: str, score_col: str, scopes: Mapping[str, Column]
) -> DataFrame:
    """Add a rank column per scope: 1 plus the number of rows with a higher score and the same scope value.

    Published scores have at most 10,001 distinct values, so ranks are computed from a bounded histogram per
    scope value instead of sorting the rows. Null scope values form their own group.
    """
    bin_keys = {
        name: struct(
            lit(name).alias("scope"),
            value.cast("string").alias("value"),
            col(score_col).alias("score"),
        )
        for name, value in scopes.items()
    }
    df = checkpoint_dataframe(df)
    histogram = (
        df.select(explode(array(*bin_keys.values())).alias("_cell"))
        .groupBy("_cell")
        .count()
    )
    score_window = Window.partitionBy("_cell.scope", "_cell.value").orderBy(
        desc("_cell.score")
    )
    rank = F.sum("count").over(score_window) - col("count") + 1
    ranks = checkpoint_dataframe(histogram.select("_cell", rank.alias("_rank")))
    for name, bin_key in bin_keys.items():
        scope_ranks = ranks.filter(col("_cell.scope") == name).withColumnRenamed(
            "_rank", name
        )
        df = lookup_join(
            df.withColumn("_cell", bin_key), scope_ranks, ["_cell"], [id_col]
        ).drop("_cell")
    return df
