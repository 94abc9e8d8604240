"""Tests for embeddings and vector search, checked against a brute-force NumPy baseline."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, length, raise_error, when

from firmlake.functions.language import passes_language_check
from firmlake.jobs.features import embed_new_titles, title_embeddings
from firmlake.operators import inverted_file, vectors
from firmlake.operators.embedding import embed_titles
from firmlake.plans.research import activity_embeddings, approx_vector_neighbours
from firmlake.sources.files import materialized
from firmlake.sources.tables import ACTIVITIES, read_table
from tests.brute_force import read_rows
from tests.support import make_df, values

VECTORS = "id bigint, embedding array<float>"


def compute_pairwise_cosines(points):
    unit_vectors = points.astype(float) / np.linalg.norm(
        points.astype(float), axis=1, keepdims=True
    )
    return np.array([(unit_vectors * row).sum(axis=1) for row in unit_vectors])


def compute_recall(hits, points):
    """Return recall@10 against exact search, asserting that hits are unique and correctly scored and ranked."""
    cosines = compute_pairwise_cosines(points)
    np.fill_diagonal(cosines, -2)
    top_10_cutoffs = np.sort(cosines, axis=1)[:, -10]
    assert len({hit[:2] for hit in hits}) == len(hits)
    assert all(
        cosine == pytest.approx(cosines[a, b], abs=1e-12) and rank <= 10
        for a, b, rank, cosine in hits
    )
    assert sorted(hits, key=lambda hit: (hit[0], hit[2])) == sorted(
        hits, key=lambda hit: (hit[0], -hit[3], hit[1])
    )
    return sum(cosines[a, b] >= top_10_cutoffs[a] for a, b, _, _ in hits) / (
        10 * len(points)
    )


@pytest.fixture(scope="module")
def points():
    """Return random vectors, a third of which are identical."""
    samples = np.random.default_rng(6).normal(size=(600, 16)).astype(np.float32)
    samples[::3] = samples[0]
    return samples


@pytest.mark.parametrize("broadcast_limit", [10_000, 5], ids=["broadcast", "tiled"])
def test_nearest_neighbours_are_exact_and_break_ties_by_lowest_id(
    spark, points, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(vectors, "MAX_BROADCAST_QUERIES", broadcast_limit)
    monkeypatch.setattr(vectors, "TILE_SIZE", 50)
    vectors_df = make_df(spark, VECTORS, enumerate(points.tolist()))
    hits_df = vectors.find_nearest_neighbours(
        vectors_df.filter("id < 120"), vectors_df, k=4
    )
    nearest_ids = np.argsort(
        -compute_pairwise_cosines(points)[:120], axis=1, kind="stable"
    )[:, :4]
    expected = [
        (query_id, rank, neighbour_id)
        for query_id, row in enumerate(nearest_ids)
        for rank, neighbour_id in enumerate(row, 1)
    ]
    assert values(hits_df, "id", "neighbour_rank", "neighbour_id") == expected


def test_approximate_search_maintains_recall_with_duplicate_vectors(
    spark, points, monkeypatch
):
    monkeypatch.setattr(inverted_file, "TASK_VECTORS", 50)
    hits_df = inverted_file.find_approximate_neighbours(
        make_df(spark, VECTORS, enumerate(points.tolist()))
    )
    assert (
        compute_recall(
            values(hits_df, "id", "neighbour_id", "neighbour_rank", "cosine"), points
        )
        >= 0.7
    )


@pytest.mark.parametrize("count", [1, 3, 14])
def test_approximate_search_handles_small_inputs(spark, points, count):
    hits_df = inverted_file.find_approximate_neighbours(
        make_df(spark, VECTORS, enumerate(points[:count].tolist()))
    )
    assert hits_df.count() == count * min(10, count - 1)


@pytest.mark.parametrize(
    "topics, effort, share", [(0, inverted_file.EFFORT, 0.3), (200, 0.4, 0.02)]
)
def test_large_table_search_maintains_recall_within_comparison_budget(
    spark, topics, effort, share
):
    points = np.random.default_rng(7).normal(size=(20_000, 64)).astype(np.float32)
    if topics:
        points += 2 * np.resize(points[:topics], points.shape)
    hits_df = materialized(
        inverted_file.probe_cells(
            make_df(spark, VECTORS, enumerate(points.tolist())), 10, effort
        )
    )
    assert hits_df.agg(F.sum("compared")).first()[0] < share * len(points) ** 2
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    exact_pairs = {
        (query_id, neighbour_id)
        for query_id in range(300)
        for neighbour_id in np.argsort(-unit_vectors @ unit_vectors[query_id])[1:11]
    }
    assert (
        len(
            exact_pairs
            & set(
                values(
                    vectors.rank_hits(hits_df.filter("id < 300"), 10),
                    "id",
                    "neighbour_id",
                )
            )
        )
        >= 0.7 * 3000
    )


def test_recall_on_sample_vectors_meets_threshold(spark, tables):
    rows = read_rows(tables, "embeddings")
    valid_rows = [
        row
        for row in rows
        if len(row["embedding"] or ()) == 64 and any(row["embedding"])
    ]
    index_by_id = {row["vec_id"]: index for index, row in enumerate(valid_rows)}
    hits = [
        (index_by_id[a], index_by_id[b], *rest)
        for a, b, *rest in values(approx_vector_neighbours(spark, tables))
    ]
    assert (
        compute_recall(hits, np.array([row["embedding"] for row in valid_rows])) >= 0.7
    )


def make_activities_df(spark, *titles):
    return make_df(
        spark,
        ACTIVITIES,
        [{"activity_id": str(n), "title": title} for n, title in enumerate(titles)],
    )


def test_embeddings_depend_only_on_full_normalized_title(spark):
    long_title = "あ" * 20_000
    embeddings = dict(
        values(
            embed_titles(
                make_activities_df(
                    spark, "ｾｰﾙ", "セール", "森", long_title, long_title + "い"
                )
            ),
            "activity_id",
            "embedding",
        )
    )
    assert embeddings["0"] == embeddings["1"] and embeddings["3"] != embeddings["4"]
    assert np.linalg.norm(list(embeddings.values()), axis=1) == pytest.approx(
        1, abs=1e-6
    )


def test_encodes_only_new_titles_that_pass_language_check(spark, lake):
    def make_stub_encoder(expected_title):
        return lambda text: array(
            when(text == expected_title, length(text)).otherwise(raise_error(text))
        )

    embed_new_titles(
        make_activities_df(spark, "求人", "hiring", "", None),
        lake.features,
        make_stub_encoder("求人"),
    )
    embed_new_titles(
        make_activities_df(spark, "求人", "お知らせ"),
        lake.features,
        make_stub_encoder("お知らせ"),
    )
    assert values(title_embeddings(lake.features).read(spark), "embedding") == [
        [2.0],
        [4.0],
    ]


def test_sample_embeddings_cluster_by_activity_type(spark, tables):
    titles_df = read_table(spark, tables, "activities").filter(
        passes_language_check(col("title"))
    )
    title_by_id = dict(values(titles_df, "activity_id", "title"))
    rows = activity_embeddings(spark, tables).collect()
    assert sorted(row.activity_id for row in rows) == sorted(title_by_id)

    def compute_pair_totals(key_fn):
        """Return the total cosine similarity and the count of ordered row pairs that share a key."""
        _, group_ids = np.unique([key_fn(row) for row in rows], return_inverse=True)
        group_sums = np.zeros((group_ids.max() + 1, len(rows[0].embedding)))
        np.add.at(group_sums, group_ids, [row.embedding for row in rows])
        return np.array([(group_sums**2).sum(), (np.bincount(group_ids) ** 2).sum()])

    same_type_totals = compute_pair_totals(lambda row: str(row.activity_type))
    intra_type = same_type_totals - compute_pair_totals(
        lambda row: hash((row.activity_type, title_by_id[row.activity_id]))
    )
    inter_type = compute_pair_totals(lambda row: 0) - same_type_totals
    assert intra_type[0] / intra_type[1] - inter_type[0] / inter_type[1] >= 0.05
