"""Approximate nearest neighbour search using multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012).

Vectors are encoded as binary codes using a rotation learned by iterative quantisation (Gong and Lazebnik, CVPR 2011).
Each code is split into m substrings, each with its own lookup table. A code within Hamming radius r of a query is
within r // m of it on at least one substring, so probing to that distance retrieves every such code. Candidates are
then reranked using the original vectors.

The index is hash-partitioned by ID into shards of bounded size, and every block of queries is run against every shard.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from firmlake.frames import empty_dataframe
from firmlake.llm.batches import sizes_to_offsets, concat_ranges
from firmlake.operators.ordering import top_per_key

SUBSTRING_BITS = 16
NEIGHBOURS_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"


@dataclass(frozen=True)
class SearchSettings:
    """Index build and search settings, independent of the dataset size.

    The rotation is fitted on at most ``sample_rows`` vectors. A query's search radius is the expected Hamming distance
    to its current k-th nearest neighbour plus ``margin`` standard deviations. With a margin of 2, the miss rate is
    about 1 in 40 for that neighbour and lower for closer ones.
    """

    substrings: int = 16
    margin: float = 2.0
    sample_rows: int = 4096
    rotation_steps: int = 15
    shard_rows: int = 16_384
    block_queries: int = 8192


@dataclass(frozen=True)
class Quantiser:
    """Encodes vectors as binary codes by centring them, rotating them and taking the signs."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_bits: int, num_iterations: int) -> "Quantiser":
        """Fit by alternately optimising the codes for a fixed rotation and the rotation for fixed codes."""
        sample = np.unique(sample, axis=0)
        centre = np.median(sample, axis=0)
        centred = sample - centre
        unit_vectors = centred / np.maximum(
            np.linalg.norm(centred, axis=1, keepdims=True), np.finfo(float).tiny
        )
        rotation = _nearest_orthonormal(
            np.random.default_rng(0).standard_normal((len(centre), num_bits))
        )
        for _ in range(num_iterations):
            # Adding the previous rotation constrains the directions in which the sample has no variance.
            rotation = _nearest_orthonormal(
                unit_vectors.T @ np.sign(unit_vectors @ rotation) + rotation
            )
        return cls(centre, rotation)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of 16-bit substrings."""
        return np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1).view(
            np.uint16
        )


class MultiIndex:
    """Index of binary codes with one direct-address table per substring."""

    def __init__(self, codes: np.ndarray):
        self.tables = np.arange(codes.shape[1]) << SUBSTRING_BITS
        buckets = (codes + self.tables).ravel()
        self.rows = np.argsort(buckets) // codes.shape[1]
        bucket_sizes = np.bincount(
            buckets, minlength=len(self.tables) << SUBSTRING_BITS
        )
        self.starts = sizes_to_offsets(bucket_sizes)
        self.filled = bucket_sizes > 0
        popcounts = np.bitwise_count(np.arange(2**SUBSTRING_BITS))
        self.flips = [
            np.flatnonzero(popcounts == count) for count in range(SUBSTRING_BITS + 1)
        ]

    def probe(self, code: np.ndarray, distance: int) -> np.ndarray:
        """Return rows with a substring exactly ``distance`` bits away from the code's, possibly with duplicates."""
        buckets = ((code + self.tables)[:, None] ^ self.flips[distance]).ravel()
        buckets = buckets[self.filled[buckets]]
        starts = self.starts[buckets]
        return self.rows[concat_ranges(starts, self.starts[buckets + 1] - starts)]


class Shard:
    """One partition of the indexed vectors, with its binary codes and lookup tables."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, quantiser: Quantiser, margin: float
    ):
        self.ids = ids
        self.vectors = vectors
        self.quantiser = quantiser
        self.margin = margin
        self.codes = quantiser.encode(vectors)
        self.index = MultiIndex(self.codes)
        norms = np.linalg.norm(vectors - quantiser.centre, axis=1)
        self.shortest = norms.min()
        self.longest = norms.max()

    def search(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and distances of the approximate ``k`` nearest neighbours.

        The probe distance grows until it covers the search radius, which shrinks as closer neighbours are found.
        """
        code = self.quantiser.encode(query[None])[0]
        unvisited = self.ids != query_id
        radius = len(code) * SUBSTRING_BITS
        ids, distances = self.ids[:0], np.empty(0)
        for probe_distance in range(SUBSTRING_BITS + 1):
            if probe_distance > radius // len(code) or not unvisited.any():
                break
            prev_unvisited = unvisited.copy()
            unvisited[self.index.probe(code, probe_distance)] = False
            candidates = np.flatnonzero(prev_unvisited != unvisited)
            candidates = candidates[
                np.bitwise_count(self.codes[candidates] ^ code).sum(axis=1) <= radius
            ]
            ids = np.concatenate([ids, self.ids[candidates]])
            distances = np.concatenate(
                [distances, np.linalg.norm(self.vectors[candidates] - query, axis=1)]
            )
            top_k = np.lexsort((ids, distances))[:k]
            ids, distances = ids[top_k], distances[top_k]
            if len(ids) == k:
                radius = self._radius(query, distances[-1])
        return ids, distances

    def _radius(self, query: np.ndarray, distance: float) -> int:
        """Convert a Euclidean distance to a Hamming search radius.

        The expected Hamming distance is proportional to the angle between the centred vectors, so this uses the
        largest angle possible at this distance given the shard's range of norms.
        """
        query_norm = np.linalg.norm(query - self.quantiser.centre)
        vec_norm = min(
            max(math.sqrt(max(query_norm**2 - distance**2, 0)), self.shortest),
            self.longest,
        )
        cosine = (
            (query_norm**2 + vec_norm**2 - distance**2) / (2 * query_norm * vec_norm)
            if query_norm * vec_norm
            else -1
        )
        flip_prob = math.acos(min(max(cosine, -1), 1)) / math.pi
        num_bits = self.codes.shape[1] * SUBSTRING_BITS
        return math.ceil(
            num_bits * flip_prob
            + self.margin * math.sqrt(num_bits * flip_prob * (1 - flip_prob))
        )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. The score is the exact Euclidean distance in double
    precision. Ranks start at 1, ties go to the smaller ID, and a query never matches its own ID. Duplicate rows count
    once. Rows are dropped if the ID is null, or if the vector is null, is all zeros, contains a null or non-finite
    value, or does not have the most common dimension.
    """
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    dimension = size("embedding")
    most_common_dim = (
        vectors.groupBy(dimension.alias("length"))
        .count()
        .orderBy(desc("count"), "length")
        .first()
    )
    if not most_common_dim:
        return empty_dataframe(vectors.sparkSession, NEIGHBOURS_SCHEMA)
    vectors, queries = (
        df.filter(dimension == most_common_dim["length"]) for df in (vectors, queries)
    )
    sample = _to_embedding_matrix(
        vectors.orderBy(xxhash64("vec_id")).limit(settings.sample_rows).toArrow()
    )
    quantiser = Quantiser.fit(
        sample, settings.substrings * SUBSTRING_BITS, settings.rotation_steps
    )

    def search_shard(vector_table: pa.Table, query_table: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if vector_table.num_rows and query_table.num_rows:
            shard = Shard(
                *_deduplicate_vectors(vector_table), quantiser, settings.margin
            )
            for query_id, query in zip(*_deduplicate_vectors(query_table), strict=True):
                ids, distances = shard.search(query_id, query, k)
                results.append((np.full(len(ids), query_id), ids, distances))
        return pa.table(
            [*map(np.concatenate, zip(*results, strict=True))],
            ["query_id", "vec_id", "score"],
        )

    num_shards = math.ceil(most_common_dim["count"] / settings.shard_rows)
    num_blocks = max(1, math.ceil(queries.count() / settings.block_queries))
    vector_groups = _partition_and_replicate(
        vectors, "shard", num_shards, "block", num_blocks
    ).groupBy("shard", "block")
    query_groups = _partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).groupBy("shard", "block")
    candidates = vector_groups.cogroup(query_groups).applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score double"
    )
    ranked_df = top_per_key(candidates, ["query_id"], ["score", "vec_id"], k, "rank")
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    # Re-alias the columns to avoid ambiguous references when the queries are derived from the indexed vectors.
    return (
        vectors.filter(is_valid)
        .select(col("vec_id").cast("bigint"), "embedding")
        .toDF("vec_id", "embedding")
    )


def _partition_and_replicate(
    df: DataFrame,
    bucket_col: str,
    num_buckets: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Assign each row a ``bucket_col`` by hashing its ID, then replicate it for every value of ``replica_col``."""
    bucketed_df = df.withColumn(bucket_col, pmod(F.hash("vec_id"), lit(num_buckets)))
    return bucketed_df.withColumn(
        replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
    )


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(table.num_rows, -1)
    )


def _deduplicate_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids, first_indices = np.unique(table["vec_id"].to_numpy(), return_index=True)
    return ids, _to_embedding_matrix(table)[first_indices]


def _nearest_orthonormal(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt
