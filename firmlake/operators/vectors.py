"""Exact cosine nearest-neighbour search. Vectors are rows of a numeric ``id`` and an ``embedding``.

Spark distributes the vectors across tasks. Each task uses numpy to score one bounded block against another,
and emits only the top k hits per query.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    asc,
    avg,
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
)

from firmlake.operators.ordering import top_per_key

MAX_BROADCAST_QUERIES = 10_000
# Approximate maximum number of queries, and of corpus vectors, that one task scores against each other.
TILE_SIZE = 8192

_HITS = "id bigint, neighbour_id bigint, cosine double"
_SCORES_AT_ONCE = 2**18


def filter_valid_vectors(df: DataFrame, dimensions: int) -> DataFrame:
    """Keep the rows whose embedding has the expected length, contains only finite values and is not all zero."""
    is_finite = forall("embedding", lambda element: F.abs(element) < math.inf)
    is_nonzero = (array_min("embedding") != 0) | (array_max("embedding") != 0)
    return df.filter((size("embedding") == dimensions) & is_finite & is_nonzero)


def compute_mean_vectors(
    df: DataFrame, group_column: str, dimensions: int
) -> DataFrame:
    """Compute the mean embedding of each non-null group, with the group key as ``id``. Invalid means are dropped."""
    mean = array(*(avg(col("embedding")[index]) for index in range(dimensions)))
    means = (
        df.filter(col(group_column).isNotNull())
        .groupBy(col(group_column).alias("id"))
        .agg(mean.alias("embedding"))
    )
    return filter_valid_vectors(means, dimensions)


def find_nearest_neighbours(
    queries: DataFrame, corpus: DataFrame, k: int = 10
) -> DataFrame:
    """Find each query's exact ``k`` nearest corpus vectors: ``id``, ``neighbour_id``, ``cosine``, ``neighbour_rank``.

    A small query set is broadcast to avoid shuffling the corpus. A large one is scored tile by tile.
    """
    queries, corpus = _plain(queries), _plain(corpus)
    collected_queries = queries.limit(MAX_BROADCAST_QUERIES + 1).toArrow()
    if collected_queries.num_rows > MAX_BROADCAST_QUERIES:
        return rank_hits(_search_tiles(queries, corpus, k), k)
    broadcast_queries = corpus.sparkSession.sparkContext.broadcast(collected_queries)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_k_hits(
                broadcast_queries.value, pa.Table.from_batches([batch]), k
            ).to_batches()

    return rank_hits(corpus.mapInArrow(search_partition, _HITS), k)


def to_unit_vectors(vectors: pa.Table) -> np.ndarray:
    """Convert a table's embeddings to a matrix of L2-normalised rows."""
    flat = vectors["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64)
    matrix = flat.reshape(vectors.num_rows, len(flat) // max(vectors.num_rows, 1))
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def rank_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` hits per id with their ``neighbour_rank``, breaking ties by lowest neighbour id."""
    return top_per_key(
        hits, ["id"], [desc("cosine"), asc("neighbour_id")], k, "neighbour_rank"
    )


def _search_tiles(queries: DataFrame, corpus: DataFrame, k: int) -> DataFrame:
    """Find the top ``k`` hits per query in each tile of a grid, hashing queries to rows and the corpus to columns."""
    grid_rows, grid_columns = (
        max(1, math.ceil(side.count() / TILE_SIZE)) for side in (queries, corpus)
    )

    def group_by_tile(
        side: DataFrame,
        bucket_axis: str,
        num_buckets: int,
        replica_axis: str,
        num_replicas: int,
    ) -> GroupedData:
        bucketed = side.withColumn(bucket_axis, pmod(F.hash("id"), lit(num_buckets)))
        return bucketed.withColumn(
            replica_axis, explode(sequence(lit(0), lit(num_replicas - 1)))
        ).groupBy("row", "column")

    def search_tile(tile_queries: pa.Table, tile_corpus: pa.Table) -> pa.Table:
        return _top_k_hits(tile_queries, tile_corpus, k)

    tiles = group_by_tile(queries, "row", grid_rows, "column", grid_columns).cogroup(
        group_by_tile(corpus, "column", grid_columns, "row", grid_rows)
    )
    return tiles.applyInArrow(search_tile, _HITS)


def _top_k_hits(queries: pa.Table, corpus: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` most similar corpus vectors, breaking ties by lowest id."""
    hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if queries.num_rows and corpus.num_rows:
        query_matrix = to_unit_vectors(queries)
        corpus_matrix = to_unit_vectors(corpus)
        query_ids = queries["id"].to_numpy()
        corpus_ids = corpus["id"].to_numpy()
        k = min(k, len(corpus_matrix))
        batch_size = max(1, _SCORES_AT_ONCE // len(corpus_matrix))
        corpus_float32 = corpus_matrix.T.astype(np.float32)
        tolerance = 2 * (len(corpus_float32) + 2) * np.finfo(np.float32).eps
        for start in range(0, len(query_matrix), batch_size):
            # Select candidates in float32, allowing for its rounding error, then rerank them in float64.
            scores = (
                query_matrix[start : start + batch_size].astype(np.float32)
                @ corpus_float32
            )
            candidates = np.flatnonzero(
                scores >= np.partition(scores, -k, axis=1)[:, [-k]] - tolerance
            )
            query_rows, corpus_rows = np.divmod(
                candidates + start * len(corpus_matrix), len(corpus_matrix)
            )
            cosine = (query_matrix[query_rows] * corpus_matrix[corpus_rows]).sum(axis=1)
            order = np.lexsort((corpus_ids[corpus_rows], -cosine, query_rows))
            top_k = order[
                np.arange(len(query_rows)) - np.searchsorted(query_rows, query_rows) < k
            ]
            hits.append(
                (
                    query_ids[query_rows[top_k]],
                    corpus_ids[corpus_rows[top_k]],
                    cosine[top_k],
                )
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*hits)],
        ["id", "neighbour_id", "cosine"],
    )


def _plain(vectors: DataFrame) -> DataFrame:
    return vectors.select(col("id").cast("bigint"), "embedding")
