"""Exact percentiles for groups of any size.

Spark's exact ``percentile`` collects every distinct value of a group in one task's memory. This module
uses a histogram to locate the narrow bin containing the target rank, then sorts only that bin.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    floor,
    lit,
    log1p,
    shiftright,
    signum,
    struct,
    when,
)

from firmlake.sources.files import checkpoint_dataframe

# Maps a group size to a 1-based rank.
Rank = Callable[[Column], Column]

# Log-scale bins have a relative width of 1/2048, so 90,000 bins cover all 64-bit integers.
_BINS_PER_E_FOLD = 2048


def percentile_rank(percent: int) -> Rank:
    """Return the nearest-rank function for a percentile: ``ceil(size * percent / 100)``."""
    return lambda size: call_function("div", size * percent + 99, lit(100))


def upper_median_rank(size: Column) -> Column:
    """Return the rank of the upper median. Use ``percentile_rank(50)`` for the lower median."""
    return shiftright(size, 1) + 1


def value_counts(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Count each numeric ``value`` per group, including nulls, and checkpoint the result for reuse."""
    return checkpoint_dataframe(df.groupBy(*keys, value.alias("value")).count())


def values_at_ranks(
    counts: DataFrame, keys: Sequence[str], ranks: Mapping[str, Rank]
) -> DataFrame:
    """Return the value at each named rank per group of ``value_counts`` output, omitting all-null groups."""
    log_bin = floor(signum("value") * log1p(F.abs("value")) * _BINS_PER_E_FOLD).alias(
        "bin"
    )
    counts = counts.filter(col("value").isNotNull()).select(
        struct(*keys).alias("group"), log_bin, "value", "count"
    )
    group_window = Window.partitionBy("group")
    histogram = counts.groupBy("group", "bin").agg(F.sum("count").alias("in_bin"))
    histogram = histogram.withColumns(
        {
            "size": F.sum("in_bin").over(group_window),
            "below": F.sum("in_bin").over(group_window.orderBy("bin")) - col("in_bin"),
        }
    )
    rank_in_bin = {
        name: rank(col("size")) - col("below") for name, rank in ranks.items()
    }
    target_bins = histogram.select(
        struct("group", "bin").alias("place"),
        *(
            when(rank.between(1, col("in_bin")), rank).alias(name)
            for name, rank in rank_in_bin.items()
        ),
    ).dropna("all", subset=list(ranks))

    cumulative_count = F.sum("count").over(Window.partitionBy("place").orderBy("value"))
    return (
        counts.select(struct("group", "bin").alias("place"), "value", "count")
        .join(target_bins, "place")
        .withColumn("reached", cumulative_count)
        .groupBy(*(col("place.group")[key].alias(key) for key in keys))
        .agg(
            *(
                F.min(when(col("reached") >= col(name), col("value"))).alias(name)
                for name in ranks
            )
        )
    )
