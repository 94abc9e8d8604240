"""Tests for language model scoring: exact counts, normalized probabilities and gains on held-out text."""

import math
import random
import zlib

import duckdb
import numpy as np
import pytest

from firmlake.llm import language_model
from firmlake.llm.language_model import ModelSettings, train_language_model
from firmlake.llm.maxent import MaxEnt
from firmlake.llm.plans import language_model_scores
from firmlake.llm.plans_sql import UNIGRAM_SCORES_SQL
from firmlake.sources.tables import table_path
from tests.llm.support import EDGE_CASE_ROWS, sort_by_id, documents
from tests.support import values

SMALL_MODEL_SETTINGS = ModelSettings(
    classes=4, rows_per_feature=1451, head_tokens=10, steps=2
)


def test_factored_softmax_sums_to_one_and_learns_skip_gram():
    rng = np.random.default_rng(0)
    model = MaxEnt.unigram(np.ones((4, 4)), 1451)
    sequences = rng.integers(16, size=(40_000, 3))
    sequences[:, 2] = sequences[:, 0]
    model.learn(
        sequences.ravel(),
        np.tile(np.arange(3), len(sequences)),
        np.zeros(len(model.weights)),
    )
    continuations = np.array([[5, 9, next_token] for next_token in range(16)])
    probabilities = (
        10
        ** model.log10_probabilities(continuations.ravel(), np.tile(np.arange(3), 16))[
            2::3
        ]
    )
    assert probabilities.sum() == pytest.approx(1, abs=1e-5) and probabilities[5] > 0.8


def test_unigram_scores_match_reference_sql_and_model_improves_on_held_out_text(
    spark, tables
):
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        connection.read_parquet(table_path(tables, "documents")).create_view(
            "documents"
        )
        expected = sorted(connection.sql(UNIGRAM_SCORES_SQL).fetchall())
    actual = values(language_model_scores(spark, tables))
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-10
    )
    held_out = [row for row in actual if row[1]]
    assert (
        sum(row[6] - row[5] for row in held_out) / sum(row[2] for row in held_out)
        > 0.05
    )


def test_model_learns_word_order_from_merged_updates(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_MERGE_FAN_IN", 2)
    rng = random.Random(1)
    token_cycle = "a b c d e f".split() * 9
    rows = [
        (n, " ".join(token_cycle[rng.randrange(6) :][: rng.randint(20, 48)]))
        for n in range(3000)
    ]
    model = train_language_model(documents(spark, rows), SMALL_MODEL_SETTINGS)
    eval_texts = ["a b c d e f", "f e d c b a", "a b c d e unheard"]
    ordered_row, reversed_row, oov_row = values(
        model.score(documents(spark, enumerate(eval_texts)))
    )
    assert ordered_row[3] == pytest.approx(reversed_row[3])
    assert (
        ordered_row[4] > ordered_row[3] > reversed_row[4]
        and oov_row[4] < ordered_row[4]
    )


def test_edge_case_counts_are_exact_beyond_head_tokens(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    tokenized_docs = [
        [*(text or "").encode().lower().split(), None] for _, text in EDGE_CASE_ROWS
    ]
    counts = {}
    for token in (token for tokens in tokenized_docs for token in tokens):
        counts[token] = counts.get(token, 0) + 1
    smoothed_total = sum(counts.values()) + len(counts) + 1
    unigram_scores = [
        sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens)
        for tokens in tokenized_docs
    ]
    expected = sort_by_id(
        (row[0], len(tokens), len(tokens), score)
        for row, tokens, score in zip(
            EDGE_CASE_ROWS, tokenized_docs, unigram_scores, strict=True
        )
    )
    actual = values(train_language_model(docs, SMALL_MODEL_SETTINGS).score(docs))
    assert [row[:4] for row in actual] == [pytest.approx(row) for row in expected]
    assert all(-math.inf < row[4] < 0 for row in actual)


def test_model_trained_on_empty_corpus_is_uniform(spark):
    model = train_language_model(documents(spark, []), SMALL_MODEL_SETTINGS)
    assert values(model.score(documents(spark, [(1, "a b")]))) == [
        (1, 3, 0, 0.0, pytest.approx(-3 * math.log10(16)))
    ]
    assert model.score(documents(spark, [])).isEmpty()
