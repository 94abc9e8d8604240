"""Tests that the skew-safe operators match their naive equivalents."""

import itertools
import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    floor,
    lag,
    row_number,
    sort_array,
    spark_partition_id,
    when,
)

from firmlake import frames
from firmlake.operators import graph, ordering, quantiles, similarity, skew
from tests import brute_force
from tests.support import make_df, get_physical_plan, values


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame where about half the rows share one key and a sixth have a null key."""
    rng = random.Random(3)
    keys = ["hot", "hot", "hot", None, "a", "b"]
    data = [
        (
            n,
            rng.choice(keys),
            rng.choice([None, 0, 0, -5, 10**12 + rng.randrange(9), n]),
        )
        for n in range(300)
    ]
    return make_df(spark, "id int, key string, value bigint", data).repartition(5)


@pytest.fixture
def without_automatic_tuning(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, everything_is_large, how):
    lookup_df = make_df(
        spark,
        "key string, extra int",
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("unused", 5)],
    )
    assert values(skew.salted_join(rows, lookup_df, ["key"], ["id"], how)) == values(
        rows.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(
    spark, without_automatic_tuning
):
    facts_df = spark.range(3_000_000).withColumn(
        "key", when(col("id") % 2 == 0, 0).otherwise(col("id") % 1000)
    )
    totals_df = facts_df.groupBy("key").count()
    joined_df = skew.salted_join(facts_df, totals_df, ["key"], ["id"], "inner")
    partition_sizes = values(
        joined_df.groupBy(spark_partition_id()).agg(count("*").alias("rows")), "rows"
    )
    assert sum(partition_sizes) == 3_000_000
    assert max(partition_sizes) < 3_000_000 / 4


def test_lookup_join_broadcasts_only_within_size_limit(
    rows, monkeypatch, without_automatic_tuning
):
    lookup_df = rows.select("id", col("value").alias("extra"))
    assert "BroadcastHashJoin" in get_physical_plan(
        skew.lookup_join(rows, lookup_df, ["id"], ["id"])
    )
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 100)
    assert "Broadcast" not in get_physical_plan(
        skew.lookup_join(rows, lookup_df, ["id"], ["id"])
    )


def test_exclude_existing_keys_prefilters_large_table_with_broadcast_semi_join(spark):
    new_df = frames.exclude_existing_keys(
        spark.range(-2, 2), spark.range(10_000_000), ["id"]
    )
    assert re.search("BroadcastHashJoin.*LeftSemi", get_physical_plan(new_df))
    assert values(new_df, "id") == [-2, -1]


def test_prefilter_broadcasts_keys_only_within_size_limit(
    rows, monkeypatch, without_automatic_tuning
):
    filtered_df = skew.prefilter_for_join(rows.filter("id < 3"), rows, ["id"])
    assert re.search(
        "BroadcastHashJoin.*LeftSemi", get_physical_plan(filtered_df)
    ) and values(filtered_df, "id") == [0, 1, 2]
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 10)
    assert skew.prefilter_for_join(rows.filter("id < 3"), rows, ["id"]) is rows


def test_many_to_many_join_detects_hot_key_by_output_size(spark):
    left_df = spark.range(40).selectExpr("id", "0 AS key")
    right_df = spark.range(5000).selectExpr("id AS other", "0 AS key")
    joined_df = skew.salted_join(
        left_df, right_df, ["key"], ["id"], "inner", fans_out=True
    )
    assert "_salt" in get_physical_plan(joined_df) and joined_df.count() == 200_000


def test_top_per_key_prunes_before_the_shuffle(rows):
    plan = get_physical_plan(ordering.top_per_key(rows, ["key"], ["id"], 3))
    assert plan.index("Exchange hashpartitioning(key") < plan.index("3, Partial")


@pytest.mark.parametrize("stretch_length", [1, 2, 25, 1000])
def test_lag_and_row_number_are_correct_across_bucket_boundaries(rows, stretch_length):
    bucketed_df = rows.withColumn("stretch", floor(col("id") / stretch_length))
    actual_df = ordering.with_lag(
        bucketed_df, ["key"], ["id"], "stretch", "value", "before"
    )
    actual_df = ordering.with_row_number(
        actual_df, ["key"], ["id"], "stretch", "position"
    )
    window = Window.partitionBy("key").orderBy("id")
    assert values(actual_df) == values(
        bucketed_df.select("*", lag("value").over(window), row_number().over(window))
    )


def test_global_row_number_is_consecutive_across_partitions(
    rows, without_automatic_tuning
):
    sorted_ids = [row.id for row in rows.orderBy(desc("value"), "id").collect()]
    positions = values(
        ordering.with_global_row_number(rows, [desc("value"), "id"], "position"),
        "position",
        "id",
    )
    assert positions == list(enumerate(sorted_ids, 1))


def test_values_at_ranks_are_exact(rows):
    percents = (1, 50, 95, 100)
    ranks = {f"p{percent}": quantiles.percentile_rank(percent) for percent in percents}
    actual_df = quantiles.values_at_ranks(
        quantiles.value_counts(rows, ["key"], col("value")), ["key"], ranks
    )
    groups = values(rows.groupBy("key").agg(sort_array(collect_list("value"))))
    expected = [
        (key, *(group[(len(group) * percent - 1) // 100] for percent in percents))
        for key, group in groups
    ]
    assert values(actual_df) == expected


def test_find_reachable_nodes_handles_deep_and_cyclic_graphs(spark):
    edges = [(n, n + 1) for n in range(20)] + [(5, 0), (3, 3), (2, 4), (2, 4), (70, 0)]
    seeds_df = make_df(spark, "node int", [(0,), (0,), (99,)])
    reachable_df = graph.find_reachable_nodes(
        seeds_df, make_df(spark, "source int, target int", edges)
    )
    assert dict(values(reachable_df)) == brute_force.compute_crawl_depths(
        [0, 99], edges
    )


def test_long_pagination_chain_converges_in_few_iterations(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(graph, "scratch_folder", lambda _: str(tmp_path))
    edges = [
        edge
        for n in range(1000)
        for edge in [(n, n + 1), (n + 1, n), (n, 0), (n, 5000 + n)]
    ] + [(100, 150)]
    reachable_df = graph.find_reachable_nodes(
        make_df(spark, "node int", [(0,)]),
        make_df(spark, "source int, target int", edges),
    )
    assert dict(values(reachable_df)) == brute_force.compute_crawl_depths([0], edges)
    assert len(list(tmp_path.iterdir())) <= 25


def test_connected_components_handles_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(1000, n) for n in range(1001, 1200)]
        + [(7000, 7000)]
    )
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2200, 2400)) for _ in range(150)
    ]
    labels = values(
        graph.connected_components(make_df(spark, "source int, target int", edges)),
        "component",
        "node",
    )
    components = {
        frozenset(node for _, node in group)
        for _, group in itertools.groupby(labels, key=lambda row: row[0])
    }
    undirected_edges = edges + [edge[::-1] for edge in edges]
    assert components == {
        frozenset(brute_force.compute_crawl_depths([a], undirected_edges))
        for a, b in edges
        if a != b
    }


@pytest.mark.parametrize(
    "threshold, limits",
    [
        (0.3, {"_COMMON_COUNT": 0}),
        (0.5, {"_RANKED_TRIGRAMS": 5}),
        (0.5, {"_COMMON_COUNT": 10, "_LONG_NAME": 9}),
        (0.6, {}),
        (1.0, {"_COMMON_COUNT": 10}),
        (0.5, {"_COMMON_COUNT": 10, "_NAMES_PER_PART": 20, "_STEP": 7}),
        (
            0.3,
            {
                "_COMMON_COUNT": 10,
                "_LONG_NAME": 9,
                "_NAMES_PER_PART": 60,
                "_ROWS_PER_SLICE": 25,
            },
        ),
    ],
    ids=str,
)
def test_name_index_matches_brute_force(spark, monkeypatch, threshold, limits):
    for limit, value in limits.items():
        monkeypatch.setattr(similarity, limit, value)
    rng = random.Random(5)

    def generate_block_and_name():
        stem = "".join(rng.choices("aab 𠮷", k=rng.randint(1, 6)))
        return rng.choice("xy"), rng.choice(["", "有限会社"]) + stem + rng.choice(
            ["", "キャピタル"]
        )

    indexed_rows = [(*generate_block_and_name(), name_id) for name_id in range(300)]
    query_rows = {generate_block_and_name() for _ in range(150)} | {
        ("x", "".join(map(chr, range(0x4E00, 0x9000))))
    }
    index = similarity.NameIndex(
        make_df(spark, "block string, name string, id int", indexed_rows), threshold
    )
    queries_df = make_df(spark, "block string, name string", query_rows)

    scored_pairs = [
        (block, name, name_id, brute_force.similarity(name, indexed_name))
        for (block, name), (indexed_block, indexed_name, name_id) in itertools.product(
            query_rows, indexed_rows
        )
        if block == indexed_block
    ]
    matches = sorted(match for match in scored_pairs if match[3] >= threshold)
    best_matches = [
        max(group, key=lambda match: match[3])
        for _, group in itertools.groupby(matches, lambda match: match[:2])
    ]
    assert (
        values(index.all_matches(queries_df), "block", "name", "id", "similarity")
        == matches
    )
    assert (
        values(index.best_matches(queries_df), "block", "name", "id", "similarity")
        == best_matches
    )


def test_name_index_materializes_at_most_one_row_per_name(spark, monkeypatch):
    row_counts = []
    original_materialized = similarity.materialized

    def materialize_and_count(df):
        materialized_df = original_materialized(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(similarity, "materialized", materialize_and_count)
    names_df = spark.range(2000).selectExpr(
        "'x' AS block", "left(md5(string(id)), 12) AS name", "id"
    )
    matches_df = similarity.NameIndex(names_df, 0.5).best_matches(names_df.drop("id"))
    assert values(matches_df, "name", "id") == values(names_df, "name", "id")
    assert max(row_counts) <= 2000


def test_name_index_does_not_match_across_blocks_in_same_tile(spark):
    names_df = spark.range(599, -1, -1).selectExpr(
        "array(string(id % 300)) AS block", "'青空物流' AS name", "id"
    )
    queries_df = spark.range(150, 450).selectExpr(
        "array(string(id)) AS block", "'青空物流' AS name"
    )
    index = similarity.NameIndex(names_df, 0.5)
    assert values(index.best_matches(queries_df), "id") == list(range(150, 300))
    assert values(index.all_matches(queries_df), "id") == [
        *range(150, 300),
        *range(450, 600),
    ]
    assert index.best_matches(queries_df.limit(0)).isEmpty()
    assert (
        similarity.NameIndex(names_df.limit(0), 0.5).all_matches(queries_df).isEmpty()
    )
