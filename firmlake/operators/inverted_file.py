"""Approximate nearest neighbour search by cosine similarity, using a two-level inverted file (IVF) index.

Regions come from distributed k-means. Within a task, each region is partitioned into cells of a fixed target size, and
a vector is indexed in only one cell. A query searches its nearest regions, probing the cells that are at least as
similar as the top few cells of its own region. The same algorithm is used for every input size.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from firmlake.frames import empty_dataframe
from firmlake.operators.ordering import top_per_key
from firmlake.operators.vectors import compute_mean_vectors, rank_hits, to_unit_vectors
from firmlake.sources.files import materialized

EFFORT = 0.9
CELL_SIZE = 32
# Approximate per-task limit, applied separately to indexed vectors and queries.
TASK_VECTORS = 2**16

_HITS = "id bigint, neighbour_id bigint, cosine double, compared bigint"
_CLUSTER_STEPS = 2
_LOCAL_STEPS = 6
_SCORES_AT_ONCE = 2**20


def find_approximate_neighbours(
    vectors: DataFrame, k: int = 10, effort: float = EFFORT
) -> DataFrame:
    """Return each vector's approximate top ``k`` as ``id``, ``neighbour_id``, ``cosine`` and ``neighbour_rank``."""
    return rank_hits(probe_cells(vectors, k, effort).drop("compared"), k)


def probe_cells(vectors: DataFrame, k: int, effort: float = EFFORT) -> DataFrame:
    """Return each vector's top ``k`` hits per region. ``compared`` sums to the number of pairs scored.

    With R regions of about R cells each, a query searches ``R ** effort`` regions and probes that many cells in its own
    region. The default gives over 70% recall even on unstructured vectors, which no index can do cheaply; clustered
    embeddings need an effort of only about 0.4.
    """
    vectors = materialized(vectors.select(col("id").cast("bigint"), "embedding"))
    num_regions = math.ceil(math.sqrt(vectors.count() / CELL_SIZE))
    if not num_regions:
        return empty_dataframe(vectors.sparkSession, _HITS)
    num_probes = math.ceil(num_regions**effort)
    # Among duplicate vectors, only the k + 1 lowest ids can be returned as neighbours; the rest are query-only.
    eligible = materialized(top_per_key(vectors, ["embedding"], ["id"], k + 1))
    centroids = _train_regions(eligible, num_regions)
    flagged = vectors.join(
        eligible.select("id", lit(True).alias("filed")), "id", "left"
    ).fillna({"filed": False})
    assigned = materialized(
        flagged.withColumn("region", _nearest_regions(centroids, 1)("embedding")[0])
    )
    index_shards = _count_shards_per_region(assigned, "parts")

    def assign_cells(shard: pa.Table) -> pa.Table:
        cell_ids, thresholds = _partition_into_cells(
            to_unit_vectors(shard), shard["filed"].to_numpy(), num_probes
        )
        return shard.append_column("cell", pa.array(cell_ids)).append_column(
            "floor", pa.array(thresholds)
        )

    sharded = (
        assigned.join(index_shards, "region")
        .withColumn("part", _assign_shard("parts"))
        .drop("parts")
    )
    cells = sharded.groupBy("region", "part").applyInArrow(
        assign_cells, f"{sharded.schema.toDDL()}, cell bigint, floor double"
    )
    cells = materialized(cells)

    probed_region = explode(_nearest_regions(centroids, num_probes)("embedding")).alias(
        "region"
    )
    queries = cells.select("id", "embedding", "floor", probed_region)
    query_shards = _count_shards_per_region(queries, "blocks")
    queries = (
        queries.join(index_shards, "region")
        .join(query_shards, "region")
        .select("*", _assign_shard("blocks").alias("block"))
    )
    indexed = (
        cells.filter("filed")
        .join(query_shards, "region")
        .withColumn("block", _explode_shards("blocks"))
    )
    group_keys = "region", "part", "block"

    def search_shard(query_shard: pa.Table, index_shard: pa.Table) -> pa.Table:
        return _search_region(query_shard, index_shard, k)

    # Both sides share lineage, so re-alias the columns to avoid ambiguous references in the optimiser.
    indexed = indexed.select(
        *(col(name).alias(name) for name in (*group_keys, "id", "embedding", "cell"))
    )
    cogrouped = (
        queries.withColumn("part", _explode_shards("parts"))
        .groupBy(*group_keys)
        .cogroup(indexed.groupBy(*group_keys))
    )
    return cogrouped.applyInArrow(search_shard, _HITS)


def _train_regions(vectors: DataFrame, num_regions: int) -> np.ndarray:
    """Fit spherical k-means from sampled seeds. There are about sqrt(n / 32) centroids for n vectors."""
    centroids = to_unit_vectors(
        vectors.orderBy(xxhash64("id")).limit(num_regions).toArrow()
    )
    for _ in range(_CLUSTER_STEPS):
        assigned = vectors.withColumn(
            "region", _nearest_regions(centroids, 1)("embedding")[0]
        )
        means = compute_mean_vectors(assigned, "region", centroids.shape[1]).toArrow()
        centroids[means["id"].to_numpy()] = to_unit_vectors(means).reshape(
            -1, centroids.shape[1]
        )
    return centroids


def _nearest_regions(centroids: np.ndarray, count: int) -> Callable[[str], Column]:
    centroids, count = centroids.copy(), min(count, len(centroids))

    @arrow_udf("array<bigint>")
    def nearest_regions(embeddings: pa.Array) -> pa.Array:
        scores = _iter_cosine_blocks(
            to_unit_vectors(pa.table({"embedding": embeddings})), centroids
        )
        region_ids = np.concatenate(
            [
                np.argpartition(block, -count, axis=1)[:, -count:].ravel()
                for block in scores
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(0, len(region_ids) + 1, count), region_ids
        )

    return nearest_regions.asNondeterministic()


def _count_shards_per_region(df: DataFrame, name: str) -> DataFrame:
    """Return the number of task-sized shards that each region needs."""
    return broadcast(
        materialized(
            df.groupBy("region").agg(ceil(F.count("*") / TASK_VECTORS).alias(name))
        )
    )


def _assign_shard(shard_count_col: str) -> Column:
    return pmod(xxhash64("id"), col(shard_count_col))


def _explode_shards(shard_count_col: str) -> Column:
    return explode(sequence(lit(0), col(shard_count_col) - 1))


def _iter_cosine_blocks(
    vectors: np.ndarray, targets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the cosine similarities of ``vectors`` to ``targets`` in row blocks to bound memory use."""
    block_size = max(1, _SCORES_AT_ONCE // len(targets))
    return (
        vectors[start : start + block_size] @ targets.T
        for start in range(0, len(vectors), block_size)
    )


def _compute_cell_centroids(
    vectors: np.ndarray, cell_ids: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the normalised centroid and member indices of each non-empty cell."""
    order = np.argsort(cell_ids, kind="stable")
    offsets = np.flatnonzero(np.diff(cell_ids[order], prepend=-1))
    sums = np.add.reduceat(vectors[order], offsets)
    return sums / np.maximum(
        np.linalg.norm(sums, axis=1, keepdims=True), 1e-12
    ), np.split(order, offsets[1:])


def _partition_into_cells(
    vectors: np.ndarray, filed: np.ndarray, num_probes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return cell ids for the indexed vectors (mask ``filed``) and every vector's cosine threshold for probing."""
    cell_ids = np.zeros(len(vectors), np.int64)
    thresholds = np.full(len(vectors), -2.0)
    indexed = vectors[filed]
    centroids = indexed[::CELL_SIZE]
    for _ in range(_LOCAL_STEPS if len(indexed) else 0):
        cell_ids[filed] = np.concatenate(
            [block.argmax(axis=1) for block in _iter_cosine_blocks(indexed, centroids)]
        )
        centroids, _ = _compute_cell_centroids(indexed, cell_ids[filed])
    if len(centroids) >= num_probes:
        thresholds = (
            np.concatenate(
                [
                    np.partition(block, -num_probes)[:, -num_probes]
                    for block in _iter_cosine_blocks(vectors, centroids)
                ]
            )
            - 1e-9
        )
    return cell_ids, thresholds


def _search_region(queries: pa.Table, filed: pa.Table, k: int) -> pa.Table:
    query_ids = queries["id"].to_numpy()
    indexed_ids = filed["id"].to_numpy()
    cosines, (neighbours, comparisons) = np.full((len(queries), k), -np.inf), np.zeros(
        (2, len(queries), k), np.int64
    )
    if len(queries) and len(filed):
        query_vecs = to_unit_vectors(queries)
        indexed_vecs = to_unit_vectors(filed)
        thresholds = queries["floor"].to_numpy()
        for centroid, cell in zip(
            *_compute_cell_centroids(indexed_vecs, filed["cell"].to_numpy()),
            strict=True,
        ):
            query_rows = np.flatnonzero(query_vecs @ centroid >= thresholds)
            for batch in np.array_split(cell, math.ceil(len(cell) / (2 * CELL_SIZE))):
                ids = np.broadcast_to(indexed_ids[batch], (len(query_rows), len(batch)))
                scores = np.where(
                    ids == query_ids[query_rows, None],
                    -np.inf,
                    query_vecs[query_rows] @ indexed_vecs[batch].T,
                )
                scores, ids = np.hstack([cosines[query_rows], scores]), np.hstack(
                    [neighbours[query_rows], ids]
                )
                top_k = np.argpartition(scores, -k, axis=1)[:, -k:]
                cosines[query_rows], neighbours[query_rows] = (
                    np.take_along_axis(arr, top_k, 1) for arr in (scores, ids)
                )
            comparisons[query_rows, 0] += len(cell)
    order = np.argsort(-cosines, axis=1)
    cosines, neighbours = (
        np.take_along_axis(arr, order, 1) for arr in (cosines, neighbours)
    )
    is_hit = cosines > -np.inf
    columns = (
        np.repeat(query_ids, is_hit.sum(axis=1)),
        neighbours[is_hit],
        cosines[is_hit].round(14),
        comparisons[is_hit],
    )
    return pa.table(list(columns), ["id", "neighbour_id", "cosine", "compared"])
