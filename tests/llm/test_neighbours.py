"""Tests for multi-index hashing, using exact nearest-neighbour search as the reference."""

import math

import numpy as np
import pytest

from firmlake.llm.neighbours import (
    MultiIndex,
    Quantiser,
    SearchSettings,
    find_nearest_neighbours,
)
from firmlake.llm.plans import embedding_neighbours
from tests.brute_force import read_rows
from tests.support import make_df, values

VECTORS = "vec_id bigint, embedding array<float>"


def compute_recall(results, points, query_ids):
    """Return recall@10 against exact search, asserting that distances and ranks are correct."""
    hits = 0
    for query_id in query_ids:
        exact = sorted(
            (math.dist(points[query_id], point), vec_id)
            for vec_id, point in points.items()
            if vec_id != query_id
        )
        neighbours = [row[1:] for row in results if row[0] == query_id]
        assert [rank for rank, _, _ in neighbours] == list(range(1, 11))
        assert neighbours == sorted(neighbours, key=lambda row: row[:0:-1])
        assert [score for *_, score in neighbours] == pytest.approx(
            [math.dist(points[query_id], points[n]) for _, n, _ in neighbours]
        )
        hits += len(
            {vec_id for _, vec_id in exact[:10]}
            & {vec_id for _, vec_id, _ in neighbours}
        )
    return hits / (10 * len(query_ids))


def test_probe_returns_all_codes_within_hamming_radius():
    rng = np.random.default_rng(1)
    codes = np.packbits(rng.random((3000, 64)) < 0.2, axis=1).view(np.uint16)
    index, radius = MultiIndex(codes), 14
    candidates = set(
        np.concatenate(
            [index.probe(codes[0], flips) for flips in range(radius // 4 + 1)]
        )
    )
    within_radius = set(
        np.flatnonzero(np.bitwise_count(codes ^ codes[0]).sum(axis=1) <= radius)
    )
    assert (
        1 < len(within_radius)
        and within_radius <= candidates
        and len(candidates) < len(codes)
    )


def test_learned_rotation_reduces_quantisation_error():
    sample = np.random.default_rng(2).normal(size=(500, 16)) * np.arange(1, 17)
    quantisers = [Quantiser.fit(sample, 16, steps) for steps in (0, 15)]
    initial_l1, learned_l1 = (
        np.abs((sample - quantiser.centre) @ quantiser.rotation).sum()
        for quantiser in quantisers
    )
    assert learned_l1 > initial_l1 and np.allclose(
        quantisers[1].rotation @ quantisers[1].rotation.T, np.eye(16)
    )


@pytest.mark.parametrize("shape", ["uniform", "clustered", "uneven", "copies"])
def test_recall_across_multiple_shards_and_query_blocks(spark, shape):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(3000, 32))
    if shape == "clustered":
        points = 50 + 0.2 * points + points[:20][rng.integers(20, size=3000)]
    if shape == "uneven":
        points *= rng.lognormal(size=(3000, 1))
    if shape == "copies":
        points[::3] = points[0]
    points = dict(enumerate(points.astype(np.float32).tolist()))
    vectors_df = make_df(spark, VECTORS, points.items())
    settings = SearchSettings(shard_rows=1000, block_queries=8, sample_rows=500)
    results = values(
        find_nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id % 100 = 0"), settings=settings
        )
    )
    assert compute_recall(results, points, range(0, 3000, 100)) >= 0.97


def test_recall_on_sample_embeddings(spark, tables):
    points = {
        row["vec_id"]: row["embedding"]
        for row in read_rows(tables, "embeddings")
        if row["embedding"]
    }
    assert (
        compute_recall(
            values(embedding_neighbours(spark, tables)),
            points,
            [n for n in points if n % 100 == 0],
        )
        >= 0.9
    )


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    valid_rows = [(0, [1.0, 0.0]), (2, [1.0, 1.0]), (1, [1.0, -1.0]), (1, [1.0, -1.0])]
    vectors_df = make_df(
        spark,
        VECTORS,
        [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)],
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df.selectExpr("*", "1 AS shard"),
        vectors_df.filter("vec_id NOT IN (1, 2)"),
    )
    assert values(neighbours_df) == [(0, 1, 1, 1.0), (0, 2, 2, 1.0)]
    assert find_nearest_neighbours(vectors_df, vectors_df.limit(0)).isEmpty()
    assert find_nearest_neighbours(vectors_df.limit(0), vectors_df).isEmpty()
    assert find_nearest_neighbours(
        vectors_df.filter("vec_id = 0"), vectors_df.filter("vec_id = 0")
    ).isEmpty()
