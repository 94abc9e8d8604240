"""Skew-tolerant joins for data where one key, or the null key, holds a large share of the rows.

Adaptive query execution splits a skewed join only when both inputs come straight from a shuffle. Most lookups
here are aggregates, which rules that out, so hot keys are detected and salted explicitly.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from firmlake.sources.files import checkpoint_dataframe

ROWS_PER_SALT = 25_000
# Only the largest keys are salted. Any key beyond this limit holds under 0.01% of the rows and joins unsalted.
MAX_SALTED_KEYS = 10_000
MAX_BROADCAST_BYTES = 32 * 2**20
# More salts than this would replicate lookup rows without distributing a key any further.
_SALTS_PER_TASK = 8


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "left",
    fans_out: bool = False,
) -> DataFrame:
    """Compute ``df.join(lookup, keys, how)``, salting the hot keys of ``df`` to split them across tasks.

    Rows with a hot key are salted by a hash of ``salt_columns``, which should distinguish them, and only
    that key's lookup rows are replicated per salt. Detecting hot keys takes an extra scan of the join keys,
    so checkpoint ``df`` first if it is expensive to compute. Set ``fans_out`` if the lookup can have many rows
    per key; skew is then estimated from the product of a key's row counts on both sides.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the repeated lookup rows")
    # The hash depends on the data type, so the join keys must have the same types on both sides.
    lookup = lookup.withColumns(
        {key: col(key).cast(df.schema[key].dataType.simpleString()) for key in keys}
    )
    key_hash = xxhash64(*keys)
    key_counts, lookup_counts = (
        side.groupBy(key_hash.alias("key_hash")).count() for side in (df, lookup)
    )
    if fans_out:
        joined_counts = key_counts.join(
            lookup_counts.toDF("key_hash", "partners"), "key_hash"
        )
        key_counts = joined_counts.select(
            "key_hash", ((col("count") - 1) * col("partners")).alias("count")
        )
    hot_keys = dict(
        key_counts.filter(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"))
        .limit(MAX_SALTED_KEYS)
        .collect()
    )
    if not hot_keys:
        return df.join(lookup, list(keys), how)

    max_salts = _SALTS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salt_counts = {
        "_hash": list(hot_keys),
        "_salts": [
            min(size // ROWS_PER_SALT + 1, max_salts) for size in hot_keys.values()
        ],
    }
    salt_table = broadcast(df.sparkSession.createDataFrame(pa.table(salt_counts)))
    num_salts = coalesce("_salts", lit(1))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.join(salt_table, key_hash == col("_hash"), "left")
        return joined.withColumn("_salt", salt).drop("_hash", "_salts")

    salted_df = with_salt(df, pmod(xxhash64(*salt_columns), num_salts))
    replicated_lookup = with_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join to a usually small lookup: broadcast it if its measured size allows, otherwise use a salted join."""
    lookup = checkpoint_dataframe(lookup)
    if _fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, salt_columns, how)


def prefilter_for_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``table`` to the join keys in ``df`` if they are small enough to broadcast; otherwise return it as is.

    Spark cannot broadcast the preserved side of an outer join, so even a small batch would force a shuffle of
    a large table. A broadcast semi join filters the table by the batch's keys as it is read instead.
    """
    distinct_keys = checkpoint_dataframe(df.select(*keys).distinct())
    return (
        table.join(broadcast(distinct_keys), list(keys), "left_semi")
        if _fits_broadcast(distinct_keys)
        else table
    )


def repartition_if_small(df: DataFrame, source: DataFrame) -> DataFrame:
    """Repartition ``df`` ahead of CPU-heavy work if its ``source`` is too small to occupy every core.

    A large source already has enough input splits, so it is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if source.rdd.getNumPartitions() <= num_cores else df
    )


def _fits_broadcast(df: DataFrame) -> bool:
    return (
        df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES
