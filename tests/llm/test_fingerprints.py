"""Tests for weighted MinHash (consistent weighted sampling) against exact generalised Jaccard similarity."""

import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from firmlake.llm.fingerprints import (
    NUM_SAMPLES,
    signature_to_hex,
    estimate_similarity,
    compute_minhash_signatures,
)
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text
from tests.support import get_physical_plan, values


def similarity(left, right):
    left_counts = Counter(left.split())
    right_counts = Counter(right.split())
    return (left_counts & right_counts).total() / (left_counts | right_counts).total()


def spark_hash(data):
    return xxhash.xxh64_intdigest(
        data.to_bytes(8, "little") if isinstance(data, int) else data, 42
    )


def reference_weighted_sample(weights, sample_index):
    """Return the sampled (term, level) using the published formulas, without skipping any random draws."""
    hashes = [spark_hash(spark_hash(term.encode()) ^ sample_index) for term in weights]
    u_upper, u_lower = (
        np.array([[h % 2**28, spark_hash(h) >> 36] for h in hashes]).T + 0.5
    ) / 2**28
    x, y = (np.array([divmod(h >> 28, 2**18) for h in hashes]).T + 0.5) / 2**18
    r = -np.log(u_lower * u_upper)
    c = -np.log((1 - x) * (1 - y))
    offset = -np.log(u_lower) / r
    levels = np.floor(np.log(list(weights.values())) / r + offset)
    min_index = np.argmin(c / np.exp(r * (levels - offset + 1)))
    return list(weights)[min_index], levels[min_index]


def test_sample_collisions_match_reference_sampler(spark):
    texts = [
        generate_text("one", num_words).lower()
        for num_words in (1, 2, 30, 60, 500, 900)
    ]
    texts += [
        LONG_TEXT.lower(),
        LONG_TEXT[:150_000].lower(),
        "ba " * 7 + "ke",
        "ba " * 9 + "ke ke",
    ]
    pairs = {
        (sample_index, actual, reference_weighted_sample(weights, sample_index))
        for doc_id, signature in values(
            compute_minhash_signatures(documents(spark, enumerate(texts)), ["doc_id"])
        )
        for weights in [Counter(texts[doc_id].split())]
        for sample_index, actual in enumerate(signature)
    }
    assert (
        len(pairs)
        == len({pair[:2] for pair in pairs})
        == len({pair[::2] for pair in pairs})
    )
    assert len(pairs) < 0.8 * NUM_SAMPLES * len(texts)


def test_collision_rate_approximates_generalised_jaccard_similarity(spark):
    weight_pairs = [([1, 1], [1, 9]), ([20, 3, 1], [5, 3, 8]), ([1, 0], [0, 1])]
    weight_pairs.append(([1] * 300 + [0] * 100, [0] * 100 + [3] * 300))
    num_trials = 150
    texts = [
        " ".join(
            f"w{trial}x{term}"
            for term, count in enumerate(weights)
            for _ in range(count)
        )
        for pair in weight_pairs
        for trial in range(num_trials)
        for weights in pair
    ]
    signatures = np.array(
        [
            row[1]
            for row in values(
                compute_minhash_signatures(
                    documents(spark, enumerate(texts)), ["doc_id"]
                )
            )
        ]
    )
    collision_rates = (
        (signatures[::2] == signatures[1::2])
        .reshape(len(weight_pairs), -1)
        .mean(axis=1)
    )
    expected = [
        similarity(*texts[start : start + 2])
        for start in range(0, len(texts), 2 * num_trials)
    ]
    assert collision_rates.tolist() == pytest.approx(expected, abs=0.015)


def test_computes_edge_case_signatures_without_python_udfs(spark):
    signatures_df = compute_minhash_signatures(
        documents(spark, [*EDGE_CASE_ROWS, (10, "\n ONE")]), ["doc_id"]
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(signatures_df))
    rows = values(signatures_df)
    signatures = dict(rows)
    assert [row[0] for row in rows] == [None, *range(1, 11)]
    assert signatures[1] == signatures[2] == signatures[3] == [0] * NUM_SAMPLES
    assert (
        signatures[8] == signatures[9] != signatures[None]
        and signatures[4] == signatures[10]
    )
    assert all(signatures[6]) and all(signatures[7])
    assert compute_minhash_signatures(
        documents(spark, []), ["doc_id"], samples=2
    ).isEmpty()


def test_similarity_estimate_and_hex_encoding(spark):
    left = lit([1, 255, 3, 4])
    right = lit([1, 255, 4, 3])
    result_df = spark.range(1).select(
        estimate_similarity(left, right), signature_to_hex(left)
    )
    assert values(result_df) == [(0.5, "00000001000000ff0000000300000004")]
