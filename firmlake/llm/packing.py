"""Best-fit bin packing of tokenized documents into training sequences, pairing large items first.

A bin holds at most two items larger than a third of its capacity, so placing those is a matching problem that a greedy
pass solves with the fewest bins. The remaining items are then packed using best-fit decreasing.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from firmlake.sources.files import materialized

# Pieces are packed in random groups of about this size. Each group adds at most one underfilled bin among thousands.
PIECES_PER_GROUP = 32_768


def pack_sequences(
    pieces: DataFrame, capacity: int, lot_pieces: int = PIECES_PER_GROUP
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (contiguous from 0) to pieces with ``doc_id``, ``piece`` and ``length``.

    Pieces of equal length are placed in ``doc_id``, ``piece`` order. Duplicate rows are packed separately, a null
    length is treated as 0, and a length outside 0 to ``capacity`` raises an error. Packing uses only the lengths; the
    other columns are materialized once and joined back.
    """
    keyed_df = materialized(
        pieces.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("serial")
        )
    )
    num_groups = max(1, math.ceil(keyed_df.count() / lot_pieces))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [(name, "ascending") for name in ("doc_id", "piece", "serial")]
        )
        bins, offsets = assign_bins(group["length"].fill_null(0).to_pylist(), capacity)
        sequence_ids = bins * num_groups + group["lot"][0].as_py()
        return pa.table(
            {"serial": group["serial"], "sequence_id": sequence_ids, "offset": offsets}
        )

    lengths_df = keyed_df.select("serial", "row.doc_id", "row.piece", "row.length")
    groups = lengths_df.withColumn(
        "lot", pmod(xxhash64("serial"), lit(num_groups))
    ).groupBy("lot")
    assignments_df = groups.applyInArrow(
        pack_group, "serial bigint, sequence_id bigint, offset bigint"
    )
    passthrough_cols = (
        col("row")[name].alias(name)
        for name in pieces.drop("sequence_id", "offset").columns
    )
    return keyed_df.join(assignments_df, "serial").select(
        *passthrough_cols, "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate ``ids`` into one row per ``sequence_id``, with ``doc_ids`` and ``offsets`` for attention masks."""
    members = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "members"
    )
    ids = aggregate("members.ids", lit(b""), lambda acc, x: concat(acc, x)).alias("ids")
    boundary_cols = col("members.doc_id").alias("doc_ids"), col("members.offset").alias(
        "offsets"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(members)
        .select("sequence_id", ids, *boundary_cols)
    )


def assign_bins(lengths: Sequence[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin ID and its offset within that bin."""
    if not all(0 <= length <= capacity for length in lengths):
        raise ValueError(f"lengths must be from 0 to {capacity}")
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    bin_loads: list[int] = []

    def place_item(item: int, bin_id: int) -> None:
        if bin_id == len(bin_loads):
            bin_loads.append(0)
        bins[item], offsets[item] = bin_id, bin_loads[bin_id]
        bin_loads[bin_id] += lengths[item]

    sorted_items = sorted(reversed(range(len(lengths))), key=lengths.__getitem__)
    first_large = bisect_right(sorted_items, capacity // 3, key=lengths.__getitem__)
    small_items = sorted_items[:first_large]
    large_items = sorted_items[first_large:]
    while large_items:
        place_item(large_items.pop(), len(bin_loads))
        num_fitting = bisect_right(
            large_items, capacity - bin_loads[-1], key=lengths.__getitem__
        )
        if num_fitting:
            place_item(large_items.pop(num_fitting - 1), len(bin_loads) - 1)

    free_space = sorted(
        (capacity - load, bin_id) for bin_id, load in enumerate(bin_loads)
    )
    for item in reversed(small_items):
        best_fit = bisect_left(free_space, (lengths[item], 0))
        bin_id = (
            free_space.pop(best_fit)[1]
            if best_fit < len(free_space)
            else len(bin_loads)
        )
        place_item(item, bin_id)
        insort(free_space, (capacity - bin_loads[bin_id], bin_id))
    return bins, offsets
