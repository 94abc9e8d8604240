"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import itertools
import re
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmlake.llm import pii
from firmlake.llm.pii_patterns import PII_KINDS, is_plausible_pii, pattern_spans
from firmlake.llm.plans import personal_data_report
from firmlake.llm.tables import read_corpus_table
from firmlake.llm.tagger import CORE, Tagger, encode_symbols, viterbi
from tests.brute_force import read_rows
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    sort_by_id,
    documents,
    generate_text,
)
from tests.support import apply_column_function, make_df, values

FRAGMENTS = [
    *"a@._+- (é٣019",
    "a@b.c",
    "1.2",
    "0255",
    "256",
    "4111 1111",
    "4111111111111111",
    "+1 555",
]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_pii_spans(text):
    spans = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn_sum = sum(digits[::-2]) + sum(
                2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
            )
            is_valid = {
                "email": True,
                "ip": all(
                    int(octet) <= 255 for octet in re.findall("[0-9]+", match[0])
                ),
                "card": 12 <= len(digits) <= 19 and luhn_sum % 10 == 0,
                "phone": 9 <= len(digits) <= 15,
            }
            spans += [(kind, *match.span())] * is_valid[kind]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark, tables):
    return pii.train_tagger(
        read_corpus_table(spark, tables, "documents").filter("doc_id % 2 = 0")
    )


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_pattern_spans_match_reference_regexes(fragments):
    assert pattern_spans("".join(fragments)) == reference_pii_spans("".join(fragments))


@pytest.mark.parametrize("unit", ["a", "9", "a@", "+1 ", "1 "])
def test_pattern_spans_scans_repetitive_input_in_linear_time(unit):
    assert pattern_spans(unit * 300_000 + "!@x.y") == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    tagger = Tagger(
        *(
            weights + rng.normal(0, 0.3, weights.shape)
            for weights in Tagger.untrained(3, 4).parameters
        )
    )
    symbols = rng.integers(128, size=(9, 5))
    tags = rng.integers(3, size=(9, 5))
    state = rng.random((2, 2, 4, 5))
    loss, gradients = tagger.gradients(symbols, tags, state.copy())
    for parameters, gradient in zip(tagger.parameters, gradients, strict=True):
        perturbation = rng.normal(0, 1e-7, parameters.shape)
        parameters += perturbation
        perturbed_loss, _ = tagger.gradients(symbols, tags, state.copy())
        assert perturbed_loss - loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        parameters -= perturbation


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 1, 6, 4])
    scores = rng.normal(size=(14, 3))
    transitions = rng.normal(size=(3, 3))
    expected = []
    for emissions in np.split(scores, np.cumsum(lengths)[:-1]):
        paths = np.array(list(itertools.product(range(3), repeat=len(emissions))))
        path_scores = emissions[np.arange(len(emissions)), paths].sum(
            axis=1
        ) + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        expected += paths[path_scores.argmax()].tolist()
    assert viterbi(scores, lengths, transitions).tolist() == expected


def test_decoding_only_ambiguous_regions_matches_full_viterbi(monkeypatch):
    rng = np.random.default_rng(2)
    for length in rng.integers(1, 200, 300):
        scores = np.vstack([np.zeros(length), rng.normal(-3, 2.5, (2, length))])
        transitions = rng.normal(size=(3, 3)) + rng.random() * 3 * np.eye(3)
        tagger = replace(Tagger.untrained(3, 2), transitions=transitions)
        monkeypatch.setattr(Tagger, "scores", lambda *_: scores)
        assert np.array_equal(
            tagger.tag(np.zeros(length)),
            viterbi(scores.T, np.array([length]), tagger.transitions),
        )


def test_tagger_precision_and_recall_on_held_out_documents(tagger, tables):
    texts = [
        row["text"] or "" for row in read_rows(tables, "documents") if row["doc_id"] % 2
    ]
    expected = {
        (n, span) for n, text in enumerate(texts) for span in pattern_spans(text)
    }
    predicted = {
        (n, span)
        for n, spans in enumerate(pii.predict_spans(texts, tagger))
        for span in spans
    }
    # Only the Luhn checksum distinguishes cards from other long numbers, and the model is not expected to learn it.
    card_spans = [(n, span) for n, span in predicted if span.kind == "card"]
    predicted -= {
        (n, span)
        for n, span in card_spans
        if not is_plausible_pii("card", texts[n][span.start : span.end])
    }
    assert len(expected & predicted) >= 0.9 * max(len(expected), len(predicted)) > 0


def test_spans_are_not_split_at_window_boundaries(tagger):
    prefix = generate_text(1, 100)
    texts = [
        f"{prefix[:start]} (415) 555-0133 {generate_text(2, 9)}"
        for start in range(CORE - 20, CORE + 5)
    ]
    assert pii.predict_spans(texts, tagger) == [
        [("phone", text.index("("), text.index("(") + 14)] for text in texts
    ]
    symbols = encode_symbols(" ".join(texts))
    full_viterbi_path = viterbi(
        tagger.scores(symbols).T, np.array([len(symbols)]), tagger.transitions
    )
    assert np.array_equal(tagger.tag(symbols), full_viterbi_path)


def test_tagger_redacts_formats_missed_by_regexes_without_false_positives(
    spark, tagger
):
    redactions = {
        "kim.lee [at] example [dot] org": "[EMAIL]",
        "kimlee(at)example.org": "[EMAIL]",
        "203[.]0[.]113[.]77": "[IP]",
        "4111.1111.1111.1111": "[CARD]",
        "415-555-0133": "[PHONE]",
        "０３-５５５５-０１３３": "[PHONE]",
        "+4111 1111 1117": "[PHONE]",
    }
    non_pii = [
        "2026-06-30",
        "version 3.13.1",
        "1,250,000",
        "4111 1111 1111 1112",
        "999.300.400.500",
        "meet at noon",
    ]
    redactions |= {value: value for value in non_pii}
    actual = apply_column_function(
        spark,
        lambda text: pii.redact_pii(text, tagger),
        [f"It was {value} on the rent." for value in redactions],
    )
    assert actual == [
        f"It was {replacement} on the rent." for replacement in redactions.values()
    ]


def test_redaction_preserves_edge_case_rows_and_scans_long_documents_fully(
    spark, tagger
):
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, (10, f"𠮷{LONG_TEXT} (415) 555-0133 or a@example.org")]
    )
    redacted_rows = values(docs_df.select("doc_id", pii.redact_pii("text", tagger)))
    assert redacted_rows == sort_by_id(
        [*EDGE_CASE_ROWS, (10, f"𠮷{LONG_TEXT} [PHONE] or [EMAIL]")]
    )


def test_tagger_learns_from_labelled_spans_and_predicts_nothing_without_examples(spark):
    texts = [
        f"{generate_text(n, 3)[:4]:4} 415-555-{n:04} {generate_text(n)}"
        for n in range(20)
    ]
    schema = "text string, marked array<struct<kind: string, start: int, end: int>>"
    labelled_df = make_df(
        spark,
        schema,
        [(text, [("phone", 5, 17), None]) for text in texts] + [(None, None)],
    )
    trained_tagger = pii.train_tagger(
        labelled_df, "marked", pii.TaggerSettings(steps=120)
    )
    assert pii.predict_spans(["Call 415-555-9876 now"], trained_tagger) == [
        [("phone", 5, 17)]
    ]
    for rows in ([], EDGE_CASE_ROWS):
        assert pii.predict_spans(
            texts[:1], pii.train_tagger(documents(spark, rows))
        ) == [[]]


def test_sample_report_matches_regex_spans_plus_adjacent_card_numbers(spark, tables):
    def serialise_spans(spans):
        return ",".join(
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        )

    expected = []
    for row in read_rows(tables, "documents"):
        regex_spans, card_candidates = reference_pii_spans(
            row["text"] or ""
        ), re.finditer(r"\b[0-9]{16}\b", row["text"] or "")
        card_spans = {
            ("card", *match.span())
            for match in card_candidates
            if reference_pii_spans(match[0])
        }
        counts = map([span[0] for span in regex_spans].count, PII_KINDS)
        digest = hashlib.sha256(serialise_spans(regex_spans).encode())
        expected.append(
            (
                row["doc_id"],
                *counts,
                digest.hexdigest(),
                serialise_spans(card_spans.union(regex_spans)),
            )
        )
    assert values(personal_data_report(spark, tables)) == sorted(expected)
