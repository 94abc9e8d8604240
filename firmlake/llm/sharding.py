"""Sharding with a k-d tree over metadata, which balances shards by byte size and clusters similar rows.

Each tree node represents a range of shards. All nodes at a level are split together, each along its own widest
dimension, at the weighted median that gives each child a byte size proportional to its shard count.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    element_at,
    lit,
    monotonically_increasing_id,
    nanvl,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from firmlake.operators.ordering import with_global_row_number
from firmlake.operators.skew import salted_join
from firmlake.sources.files import materialized

# Capped because tables with one row per shard are broadcast.
MAX_SHARDS = 2**20
# A group is never split if it is no larger than this fraction of a shard, or no larger than the largest row.
MAX_UNSPLIT_GROUP_FRACTION = 0.01


def assign_shards(
    df: DataFrame,
    size_col: str,
    dimension_cols: Sequence[str],
    group_col: str,
    shards: int | None = None,
    target_bytes: int = 2**30,
    id_col: str = "doc_id",
) -> DataFrame:
    """Add a 0-based ``shard`` id and a ``slot``, the 0-based row number within the shard ordered by ``id_col``.

    The tree is split into ``shards`` leaves if given, otherwise into leaves of about ``target_bytes`` each. Numeric
    dimensions are used directly and others are hashed; null and NaN sort first. Rows with the same ``group_col``
    value, such as duplicate texts, share coordinates, and only oversized groups (see ``MAX_UNSPLIT_GROUP_FRACTION``)
    can be split across shards. A shard's size differs from the mean by at most the largest row or unsplit group, so
    shards are empty only when rows are too few or too large to fill them. A null size counts as 0.

    The input is materialized once, so drop large columns first and join them back by id.
    """
    indexed = materialized(
        df.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("serial")
        )
    )
    row = col("row")
    axes = {
        f"axis_{i}": _to_coordinate(df, name, row[name])
        for i, name in enumerate(dimension_cols)
    }
    points = indexed.select(
        "serial",
        row[id_col].alias("id"),
        xxhash64(row[group_col]).alias("group"),
        coalesce(row[size_col].cast("bigint"), lit(0)).alias("weight"),
        *(value.alias(axis) for axis, value in axes.items()),
    )
    total_weight, max_weight, *extents = points.agg(
        F.sum("weight"), F.max("weight"), *map(_extent, axes)
    ).first()
    total_weight = total_weight or 0
    max_weight = max_weight or 0
    shards = (
        max(1, math.ceil(total_weight / target_bytes)) if shards is None else shards
    )
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"shards must be from 1 to {MAX_SHARDS}, got {shards}")

    points = _assign_units(
        points,
        list(axes),
        max(max_weight, total_weight / shards * MAX_UNSPLIT_GROUP_FRACTION),
    )
    points = materialized(points.withColumns({"shard": lit(0), "leaves": lit(shards)}))
    for _ in range((shards - 1).bit_length()):
        points = _split_nodes(
            points, dict(zip(axes, extents, strict=True)), total_weight / shards
        )

    ranked = with_global_row_number(
        points.select("shard", "id", "serial"), ["shard", "id", "serial"], "position"
    )
    offsets = broadcast(ranked.groupBy("shard").agg(F.min("position").alias("first")))
    slots = ranked.join(offsets, "shard").select(
        "serial", "shard", (col("position") - col("first")).alias("slot")
    )
    input_cols = (row[name].alias(name) for name in df.drop("shard", "slot").columns)
    return indexed.join(slots, "serial").select(*input_cols, "shard", "slot")


def write_shards(df: DataFrame, output_dir: str) -> None:
    """Write one Parquet file per ``shard`` to a new directory, with rows sorted by ``slot``."""
    df.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)


def _to_coordinate(df: DataFrame, col_name: str, value: Column) -> Column:
    if isinstance(df.schema[col_name].dataType, NumericType):
        return nanvl(value.cast("double"), lit(None))
    return when(value.isNotNull(), F.hash(value).cast("double"))


def _extent(axis: str) -> Column:
    finite = when(F.abs(axis) < math.inf, col(axis))
    return F.max(finite) - F.min(finite)


def _assign_units(
    points: DataFrame, axes: Sequence[str], max_group_weight: float
) -> DataFrame:
    """Assign each point its group's coordinates and an indivisible ``unit`` for splitting.

    The unit is the whole group, or the individual row if the group exceeds ``max_group_weight``.
    """
    agg_exprs = [
        F.sum("weight").alias("group_weight"),
        *(F.min(axis).alias(axis) for axis in axes),
    ]
    groups = materialized(points.groupBy("group").agg(*agg_exprs))
    is_oversized = col("group_weight") > max_group_weight
    unit_cols = {
        "id_in_group": when(is_oversized, col("id")),
        "unit": when(is_oversized, col("serial")),
        "unit_weight": when(is_oversized, col("weight")).otherwise(col("group_weight")),
    }
    return (
        salted_join(points.drop(*axes), groups, ["group"], ["serial"])
        .withColumns(unit_cols)
        .drop("group_weight")
    )


def _split_nodes(
    points: DataFrame, extents: dict[str, float | None], shard_weight: float
) -> DataFrame:
    """Split one tree level, assigning each point to a child. A node covers ``leaves`` shards starting at ``shard``.

    Axis widths are normalised by the full table's extents. Split points use the cumulative weight across the whole
    tree, so rounding errors do not accumulate between levels.
    """
    widths = array(
        *(
            coalesce(_extent(axis), lit(0.0)) / (extent or 1.0)
            for axis, extent in extents.items()
        )
    )
    widest = points.groupBy("shard").agg(
        array_position(widths, array_max(widths)).cast("int").alias("widest")
    )
    projected = points.join(broadcast(widest), "shard").withColumn(
        "at", element_at(array(*extents), col("widest"))
    )
    cumulative = _with_cumulative_weight(
        projected, ["shard", "at", "group", "id_in_group", "unit"]
    )

    shard, n_leaves = col("shard"), col("leaves")
    n_left = shiftright(n_leaves + 1, 1)
    goes_right = (n_leaves > 1) & (
        col("through") - col("unit_weight") / 2 >= (shard + n_left) * shard_weight
    )
    child_cols = {
        "shard": when(goes_right, shard + n_left).otherwise(shard),
        "leaves": when(goes_right, n_leaves - n_left).otherwise(n_left),
    }
    return cumulative.withColumns(child_cols).select(*points.columns)


def _with_cumulative_weight(points: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add ``through``, the running total of ``weight`` including ties. Range partitions are summed in parallel."""
    partitioned = points.repartitionByRange(*order_cols).withColumn(
        "range", spark_partition_id()
    )
    running_total = F.sum("weight").over(
        Window.partitionBy("range").orderBy(*order_cols)
    )
    local_sums = materialized(partitioned.withColumn("through", running_total))
    # Collects only one row per shuffle partition, regardless of table size.
    weights = dict(sorted(local_sums.groupBy("range").sum("weight").collect()))
    prefix_sums = [0, *accumulate(weights.values())][:-1]
    offsets = pa.table(
        {
            "range": pa.array(weights.keys(), pa.int32()),
            "before": pa.array(prefix_sums, pa.int64()),
        }
    )
    with_offsets = local_sums.join(
        broadcast(points.sparkSession.createDataFrame(offsets)), "range"
    )
    return with_offsets.withColumn("through", col("through") + col("before"))
