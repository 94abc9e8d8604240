"""SimHash near-duplicate detection, using pivot distance tables to prune candidates before the exact comparison.

By the triangle inequality, two fingerprints within Hamming distance d differ by at most d in their distance to any
reference fingerprint (pivot). Each fingerprint gets a vector of pivot distances; pairs whose vectors differ by more
than d in any position are pruned, and the remaining candidates are verified. Tables are built per bucket of
fingerprints that share a block of bits, which bounds the work per task without missing any matches.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    arrow_udf,
    bit_and,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    xxhash64,
)

from firmlake.operators.graph import connected_components
from firmlake.operators.skew import repartition_if_small, salted_join
from firmlake.sources.files import materialized

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
NUM_PIVOTS = 32
BUCKET_LIMIT = 1024
# Single-bit masks for each position of a signed 64-bit integer.
_BIT_MASKS = [1 << position for position in range(63)] + [-(2**63)]


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash fingerprint: a bit is 1 if it is set in more than half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Repeated shingles count once per occurrence. A text with
    fewer than ``shingle_words`` words forms a single shingle. Null or blank text hashes to 0.
    """

    def compute_fingerprint(data: bytes) -> bytes:
        words = data.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    @arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(compute_fingerprint(data.as_py() or b"") for data in texts),
                np.int64,
            )
        )

    return simhash_udf((col(text) if isinstance(text, str) else text).cast("binary"))


def find_near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Fingerprints are deduplicated before comparison. Blank texts are matched like any other text.
    Null ids are ignored when choosing ``component_id``, so it is null only if every id in the component is null.
    """
    texts_df = repartition_if_small(docs_df.select("doc_id", "text"), docs_df)
    hashed_df = materialized(
        texts_df.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    distinct_df = materialized(
        hashed_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    labels_df = connected_components(
        build_spanning_edges(distinct_df, max_distance)
    ).toDF("fingerprint", "component")
    component = coalesce("component", "fingerprint")
    members_df = materialized(
        distinct_df.join(labels_df, "fingerprint", "left").withColumn(
            "component", component
        )
    )
    component_ids_df = materialized(
        members_df.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    lookup_df = salted_join(
        members_df, component_ids_df, ["component"], ["fingerprint"]
    )
    lookup_df = materialized(lookup_df.select("fingerprint", "component_id"))
    return salted_join(hashed_df, lookup_df, ["fingerprint"], ["doc_id"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def without_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the smallest id in each near-duplicate group.

    Rows that share an id are treated as duplicates. Rows with a null id cannot be identified and are all kept.
    """
    groups_df = find_near_duplicate_groups(docs_df, shingle_words, max_distance)
    canonical_ids_df = (
        groups_df.filter(col("doc_id") == col("component_id")).groupBy("doc_id").count()
    )
    canonical_ids_df = materialized(canonical_ids_df.toDF("id", "rows"))
    unique_ids_df = canonical_ids_df.filter(col("rows") == 1)
    deduped_df = docs_df.join(
        unique_ids_df, docs_df["doc_id"] == unique_ids_df["id"], "left_semi"
    ).union(docs_df.filter(isnull("doc_id")))
    duplicate_ids_df = canonical_ids_df.filter(col("rows") > 1)
    if duplicate_ids_df.isEmpty():
        return deduped_df
    return deduped_df.union(
        docs_df.join(
            duplicate_ids_df, docs_df["doc_id"] == duplicate_ids_df["id"], "left_semi"
        ).dropDuplicates(["doc_id"])
    )


def build_spanning_edges(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Build ``source``, ``target`` edges between distinct ``fingerprint`` values.

    The edges yield the same connected components as the full set of near-duplicate pairs. When split into d + 1
    blocks of bits, two fingerprints within distance d match on at least one block, which serves as the bucket key.
    Buckets larger than ``bucket_limit`` are split again on the bits that still vary, so dense clusters of near
    duplicates are subdivided rather than truncated.
    """
    if not 0 <= max_distance < bucket_limit.bit_length():
        raise ValueError(
            f"a distance of {max_distance} needs a bucket limit of 2 to that power or more"
        )
    fingerprint = col("fingerprint")
    bucket = xxhash64("bucket", "block", fingerprint.bitwiseAND(col("block"))).alias(
        "bucket"
    )
    initial_masks = lit(
        [
            sum(_BIT_MASKS[block :: max_distance + 1])
            for block in range(max_distance + 1)
        ]
    )
    pending_df = fingerprints_df.select(
        fingerprint, lit(0).alias("bucket"), initial_masks.alias("blocks")
    )
    completed_dfs = []
    while True:
        members_df = materialized(
            pending_df.withColumn("block", explode("blocks")).select(
                bucket, fingerprint
            )
        )
        varying_bits = (
            bit_or(fingerprint).bitwiseXOR(bit_and(fingerprint)).alias("varying")
        )
        oversized_df = (
            members_df.groupBy("bucket")
            .agg(count("*").alias("size"), varying_bits)
            .filter(col("size") > bucket_limit)
        )
        split_masks_df = materialized(
            oversized_df.select(
                "bucket",
                _split_bit_mask(col("varying"), max_distance + 1).alias("blocks"),
            )
        )
        if split_masks_df.isEmpty():
            break
        completed_dfs.append(
            salted_join(
                members_df, split_masks_df, ["bucket"], ["fingerprint"], "left_anti"
            )
        )
        pending_df = salted_join(
            members_df, split_masks_df, ["bucket"], ["fingerprint"], "inner"
        )
    buckets_df = (
        reduce(DataFrame.unionByName, completed_dfs, members_df)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return buckets_df.mapInArrow(
        partial(_link_buckets, max_distance=max_distance),
        "source bigint, target bigint",
    )


def find_close_pairs(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return a (2, n) index array of all same-bucket pairs of unsigned fingerprints within ``max_distance``.

    Sorting by distance to the first pivot means each fingerprint is compared only with those shortly after it.
    """
    pivots = np.random.default_rng(0).integers(2**64, size=NUM_PIVOTS, dtype=np.uint64)
    distances = np.bitwise_count(fingerprints[:, None] ^ pivots).astype(np.int8)
    order = np.lexsort((distances[:, 0], buckets))
    buckets = buckets[order]
    fingerprints = fingerprints[order]
    distances = distances[order]
    pairs = [np.empty((2, 0), np.int64)]
    left = np.arange(len(fingerprints))
    for offset in range(1, len(fingerprints)):
        left = left[left + offset < len(fingerprints)]
        left = left[
            (buckets[left] == buckets[left + offset])
            & (distances[left + offset, 0] - distances[left, 0] <= max_distance)
        ]
        if not len(left):
            break
        candidates = left[
            np.abs(distances[left] - distances[left + offset]).max(axis=1)
            <= max_distance
        ]
        verified = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= max_distance
        ]
        pairs.append(order[np.stack([verified, verified + offset])])
    return np.concatenate(pairs, axis=1)


def _split_bit_mask(mask: Column, num_blocks: int) -> Column:
    """Distribute the set bits of ``mask`` round-robin across ``num_blocks`` masks."""
    set_bits = F.filter(lit(_BIT_MASKS), lambda bit: bit.bitwiseAND(mask) != 0)

    def assign_bit(blocks: Column, bit: Column) -> Column:
        return array_append(F.slice(blocks, 2, num_blocks), blocks[0].bitwiseOR(bit))

    return aggregate(
        set_bits, array_repeat(lit(0).cast("bigint"), num_blocks), assign_bit
    )


def _link_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges for rows sorted by bucket, buffering each batch's last bucket until it is complete."""
    buffered_rows = np.empty((2, 0), np.int64)
    for batch in batches:
        buffered_rows = np.concatenate(
            [
                buffered_rows,
                [batch["bucket"].to_numpy(), batch["fingerprint"].to_numpy()],
            ],
            axis=1,
        )
        complete_buckets, buffered_rows = np.split(
            buffered_rows,
            [np.searchsorted(buffered_rows[0], buffered_rows[0, -1])],
            axis=1,
        )
        yield _build_star_edges(*complete_buckets, max_distance)
    yield _build_star_edges(*buffered_rows, max_distance)


def _build_star_edges(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Reduce the matching pairs in each bucket to one edge from each non-root fingerprint to its component's root."""
    pairs = find_close_pairs(buckets, fingerprints.view(np.uint64), max_distance)
    roots = np.arange(len(fingerprints))
    while pairs.size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        pairs = roots[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
    is_non_root = fingerprints != fingerprints[roots]
    return pa.record_batch(
        {
            "source": fingerprints[is_non_root],
            "target": fingerprints[roots[is_non_root]],
        }
    )
