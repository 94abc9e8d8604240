"""Tests for k-d tree sharding, checked against a recursive reference implementation."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from firmlake.llm.plans import document_shards
from firmlake.llm.sharding import assign_shards, write_shards
from tests.brute_force import read_rows
from tests.support import make_df, values

POINTS = "doc_id int, size int, x double, y double"


def reference_split(points, first_shard, num_shards, dataset, byte_offset=0):
    if num_shards == 1:
        return {point[0]: first_shard for point in points}

    def compute_extent(rows, axis):
        return max(row[axis] for row in rows) - min(row[axis] for row in rows)

    axis = max(
        (2, 3),
        key=lambda axis: compute_extent(points, axis)
        / compute_extent(dataset["points"], axis),
    )
    num_left_shards = (num_shards + 1) // 2
    partitions = ([], [])
    cumulative_bytes = byte_offset
    for point in sorted(points, key=lambda point: point[axis]):
        partitions[
            cumulative_bytes + point[1] / 2
            >= (first_shard + num_left_shards) * dataset["share"]
        ].append(point)
        cumulative_bytes += point[1]
    right_offset = byte_offset + sum(point[1] for point in partitions[0])
    right_assignments = reference_split(
        partitions[1],
        first_shard + num_left_shards,
        num_shards - num_left_shards,
        dataset,
        right_offset,
    )
    return (
        reference_split(
            partitions[0], first_shard, num_left_shards, dataset, byte_offset
        )
        | right_assignments
    )


def test_nodes_split_at_weighted_median_of_widest_dimension(spark):
    rng = random.Random(2)
    points = [
        (n, rng.randint(1, 90), rng.random(), 1000 * rng.random() ** 3)
        for n in range(500)
    ]
    df = make_df(spark, POINTS, points)
    total_bytes = sum(point[1] for point in points)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assigned_df = assign_shards(
            df, "size", ["x", "y"], "doc_id", target_bytes=total_bytes // 5 + 1
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = reference_split(
        points, 0, 5, {"points": points, "share": total_bytes / 5}
    )
    assert dict(values(assigned_df, "doc_id", "shard")) == expected


def test_sample_shards_are_balanced_contiguous_and_colocate_duplicates(spark, tables):
    texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in read_rows(tables, "documents")
    }
    rows = document_shards(spark, tables).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (n, len(text) + 8, zlib.crc32(text)) for n, text in texts.items()
    )
    rows_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    group_bytes = Counter()
    for row in sorted(rows):
        rows_by_shard[row.shard].append(row)
        shards_by_text[texts[row.doc_id]].add(row.shard)
        group_bytes[texts[row.doc_id]] += row.size
    max_row_bytes = max(row.size for row in rows)
    mean_shard_bytes = group_bytes.total() / 24
    assert sorted(rows_by_shard) == list(range(24))
    for shard_rows in rows_by_shard.values():
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        assert (
            abs(sum(row.size for row in shard_rows) - mean_shard_bytes) <= max_row_bytes
        )
    assert all(
        len(shards_by_text[text]) == 1
        for text, size in group_bytes.items()
        if size <= max_row_bytes
    )


def test_splits_hot_key_across_shards_and_assigns_edge_case_rows(
    spark, everything_is_large, tmp_path
):
    edge_case_rows = [
        (None, None, None, None, 9, 9),
        (1, 10, float("nan"), "a", 9, 9),
        (2, 10, float("inf"), "b", 9, 9),
    ]
    hot_key_rows = [(3, 10, 0.0, "hot", 9, 9)] * 88
    df = make_df(
        spark,
        "doc_id int, size int, x double, group string, shard int, serial int",
        edge_case_rows + hot_key_rows,
    )
    assigned_df = assign_shards(df, "size", ["x", "group"], "group", shards=3)
    write_shards(assigned_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert values(stored_df.groupBy("shard").sum("size")) == [
        (0, 300),
        (1, 300),
        (2, 300),
    ]
    assert (
        values(stored_df, "serial") == [9] * 91
        and stored_df.select("shard", "slot").distinct().count() == 91
    )


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(
        make_df(spark, POINTS, []), "size", ["x"], "doc_id", shards=2
    ).isEmpty()
    with pytest.raises(ValueError, match="shards"):
        assign_shards(make_df(spark, POINTS, []), "size", ["x"], "doc_id", shards=0)
