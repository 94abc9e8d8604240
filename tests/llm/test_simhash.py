"""Tests for SimHash near-duplicate grouping, checked against per-bit majority voting and all-pairs comparison."""

import random
import re

import numpy as np
import xxhash

from firmlake.llm import simhash
from firmlake.llm.plans import near_duplicates
from tests.brute_force import read_rows
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    sort_by_id,
    documents,
    generate_text,
)
from tests.support import make_df, values


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3
    ).tolist()


def find_connected_components(num_nodes, edges):
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return components


def reference_duplicate_groups(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    for (doc_id, _), fingerprint, component in zip(
        rows,
        fingerprints,
        find_connected_components(len(rows), find_near_duplicate_pairs(fingerprints)),
        strict=True,
    ):
        yield doc_id, fingerprint, min(
            {rows[node][0] for node in component} - {None}, default=None
        )


def generate_fingerprint_cluster(seed, size):
    """Return distinct fingerprints near a random centre, plus a chain at increasing Hamming distance from it."""
    rng = random.Random(seed)
    centre = rng.getrandbits(64)
    cluster = {
        centre ^ sum(1 << bit for bit in rng.sample(range(0, 64, 2), rng.randrange(7)))
        for _ in range(size)
    }
    return sorted(cluster | {centre ^ ((1 << bits) - 1) for bits in range(0, 64, 3)})


def test_pivot_pruning_retains_all_close_pairs():
    fingerprints = generate_fingerprint_cluster(1, 800)
    pairs = simhash.find_close_pairs(
        np.zeros(len(fingerprints), int), np.array(fingerprints, np.uint64), 3
    )
    assert sorted(np.sort(pairs.T).tolist()) == [
        [a, b] for a, b in find_near_duplicate_pairs(fingerprints) if a < b
    ]


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    fingerprints = generate_fingerprint_cluster(2, 500) + generate_fingerprint_cluster(
        3, 40
    )
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges = values(
        simhash.build_spanning_edges(
            make_df(spark, "fingerprint bigint", zip(signed_fingerprints)),
            bucket_limit=64,
        )
    )
    pairs = [
        (signed_fingerprints.index(a), signed_fingerprints.index(b)) for a, b in edges
    ]
    assert find_connected_components(
        len(fingerprints), pairs
    ) == find_connected_components(
        len(fingerprints), find_near_duplicate_pairs(fingerprints)
    )


def test_sample_groups_match_all_pairs_reference(spark, tables):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(tables, "documents")]
    expected = sorted(
        (doc_id, f"{fingerprint:016x}", canonical_id)
        for doc_id, fingerprint, canonical_id in reference_duplicate_groups(rows)
    )
    assert values(near_duplicates(spark, tables)) == expected


def test_handles_edge_case_rows_and_skewed_near_duplicate_group(
    spark, everything_is_large
):
    rows = EDGE_CASE_ROWS + [
        (100 + n, f"{generate_text('copied', 500)} edit{n % 30}") for n in range(90)
    ]
    actual = values(simhash.find_near_duplicate_groups(documents(spark, rows)))
    assert [
        (doc_id, fingerprint % 2**64, canonical_id)
        for doc_id, fingerprint, canonical_id in actual
    ] == sort_by_id(reference_duplicate_groups(rows))


def test_deduplication_keeps_one_document_per_group(spark):
    deduplicated_df = simhash.without_near_duplicates(documents(spark, EDGE_CASE_ROWS))
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert values(deduplicated_df, "doc_id") == [None, 1, 4, 5, 6, 7, 8]
    assert simhash.without_near_duplicates(documents(spark, [])).isEmpty()
