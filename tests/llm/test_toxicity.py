"""Tests for weakly supervised toxicity classification. All abusive text is synthetic."""

import os

import numpy as np
import pytest

from firmlake.llm.label_model import fit_label_model
from firmlake.llm.plans import toxicity_scores
from firmlake.llm.toxicity import train_toxicity_model
from tests.brute_force import read_rows
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    write_corpus,
)
from tests.support import apply_column_function, make_df, values

LABELS = "doc_id bigint, toxic int"


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(200_000) < 0.2
    vote_rates = np.where(
        true_labels[:, None], [0.8, 0.6, 0.5, 0.7, 0.3], [0.02, 0.05, 0.01, 0.1, 0.3]
    )
    votes = (rng.random(vote_rates.shape) < vote_rates).astype(int)
    votes = np.column_stack([votes, votes[:, 3] & (rng.random(len(votes)) < 0.95)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(
        patterns, counts, np.full(len(counts), np.nan), np.full(6, 2.0)
    )
    assert model.prior == pytest.approx(0.2, abs=0.03)
    assert model.accuracies == pytest.approx(
        [true_labels[function_votes == 1].mean() for function_votes in votes.T],
        abs=0.05,
    )
    assert model.parents[5] == 3 or model.parents[3] == 5
    assert model.correlations[3, 5] > 0.9 and abs(model.correlations[0, 1]) < 0.1


def test_classifier_trains_from_labelling_functions_alone(spark):
    toxic_phrases = [
        "You are such an IDIOT!",
        "shut up, worthless moron",
        "¡Gilipollas, escoria!",
        "pathetic bullshit",
    ]
    rows = [
        (n, f"{generate_text(n)} {toxic_phrases[n // 8 % 4] if n % 8 == 0 else ''}")
        for n in range(400)
    ]
    model = train_toxicity_model(documents(spark, rows), make_df(spark, LABELS, []))
    toxic_score, benign_score = apply_column_function(
        spark,
        model.score,
        ["What a “worthless” idiot.", f"Thanks. {generate_text('new')}"],
    )
    assert toxic_score > 0.9 and benign_score < 0.1


def test_learns_new_stems_from_labels_and_scores_edge_case_rows(spark):
    rows = [
        (
            n,
            (
                f"{generate_text(n)} zorg{n}x, Zorg{n}y"
                if n % 10 == 0
                else generate_text(n)
            ),
        )
        for n in range(100, 500)
    ]
    labels = [(n, int(n % 10 == 0)) for n in range(100, 400)] + [
        (100, 1),
        (101, None),
        (None, 1),
        (999, 1),
    ]
    model = train_toxicity_model(
        documents(spark, rows + EDGE_CASE_ROWS), make_df(spark, LABELS, labels)
    )
    toxic_texts = [
        f"{generate_text('new')} zorgish zorgful",
        LONG_TEXT + " zorgs" * 300,
    ]
    scores = apply_column_function(
        spark, model.score, toxic_texts + [text for _, text in EDGE_CASE_ROWS]
    )
    assert min(scores[:2]) > 0.5 > max(scores[2:]) and scores[2] == scores[3] >= 0


def test_model_trained_on_empty_corpus_predicts_non_toxic(spark):
    model = train_toxicity_model(documents(spark, []), make_df(spark, LABELS, [(1, 1)]))
    assert apply_column_function(spark, model.score, ["idiot"])[0] < 0.5


def test_held_out_labels_and_metadata_do_not_leak_into_scores(spark, tables, tmp_path):
    docs = read_rows(tables, "documents")
    labels = read_rows(tables, "labels")
    baseline = values(toxicity_scores(spark, tables))
    held_out_ids = {row[0] for row in baseline if row[1]}
    flipped_labels = [
        (
            {**row, "toxic": int(not row["toxic"])}
            if row["doc_id"] in held_out_ids
            else row
        )
        for row in labels
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[{**row, "lang": None, "source": None} for row in docs],
        labels=flipped_labels,
    )
    assert values(toxicity_scores(spark, corpus_dir)) == [
        pytest.approx(row) for row in baseline
    ]


def test_precision_and_recall_on_held_out_sample_documents(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(tables_dir, "labels")
    }
    rows = toxicity_scores(spark, tables_dir).filter("held_out").collect()
    outcomes = [
        (true_labels[row.doc_id], row.predicted)
        for row in rows
        if row.doc_id in true_labels
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(pair) for pair in [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_positives / (true_positives + false_negatives) >= 0.9
        and true_positives / (true_positives + false_positives) >= 0.95
    )
