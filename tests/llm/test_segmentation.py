"""Tests for n-best segmentation, using a full-text dynamic programming reference and lossless round trips."""

import random

import pytest
from pyspark.sql.functions import col, count_if, every
from sentencepiece import SentencePieceProcessor

from firmlake.llm.lattice import COST_UNIT, Vocabulary
from firmlake.llm.plans import PIECE_TOKENIZER, piece_segmentations
from firmlake.llm.segmentation import decode, encode
from firmlake.llm.tables import get_tokenizer_path
from tests.brute_force import read_rows
from tests.llm.support import EDGE_CASE_ROWS, sort_by_id, documents, generate_text
from tests.support import apply_column_function, values


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(get_tokenizer_path(PIECE_TOKENIZER))


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_TOKENIZER))


def compute_lowest_costs(text, n, model, costs):
    text = "▁" + text.replace(" ", "▁") if text else ""
    best_costs = [[0]]
    for end in range(1, len(text) + 1):
        candidates = []
        for start in range(max(0, end - 20), end):
            piece_id = model.piece_to_id(text[start:end])
            if not (
                model.is_unknown(piece_id)
                or model.is_control(piece_id)
                or model.is_byte(piece_id)
            ):
                candidates += [cost + costs[piece_id] for cost in best_costs[start]]
            elif end - start == 1:
                byte_fallback_cost = sum(
                    costs[model.piece_to_id(f"<0x{byte:02X}>")]
                    for byte in text[start].encode()
                )
                candidates += [cost + byte_fallback_cost for cost in best_costs[start]]
        best_costs.append(sorted(candidates)[:n])
    return best_costs[-1]


@pytest.mark.parametrize("n", [1, 3, 12])
def test_n_best_segmentations_are_optimal_distinct_and_lossless(
    spark, vocabulary, model, n
):
    rng = random.Random(n)
    fragments = [
        "the",
        "ing",
        "a",
        " ",
        "  ",
        "\n",
        ".",
        "!!!",
        "é",
        "東京",
        "𠮷",
        "<s>",
        "<0x41>",
        "12",
    ]
    texts = ["".join(rng.choices(fragments, k=size % 15)) for size in range(150)] + [
        generate_text(1, 200),
        "tie " * 30,
    ]
    segmentations = values(encode(documents(spark, enumerate(texts)), vocabulary, n))
    for doc_id, text in enumerate(texts):
        _, ranks, scores, paths = zip(
            *(row for row in segmentations if row[0] == doc_id), strict=True
        )
        expected_costs = compute_lowest_costs(text, n, model, vocabulary.costs)
        assert [
            sum(vocabulary.costs[piece_id] for piece_id in path) for path in paths
        ] == expected_costs
        assert scores == pytest.approx([-cost * COST_UNIT for cost in expected_costs])
        assert ranks == tuple(range(1, len(set(map(tuple, paths))) + 1))
        assert {model.decode(path) or "" for path in paths} == {text}


def test_edge_case_rows_round_trip(spark, vocabulary):
    encoded_df = encode(documents(spark, EDGE_CASE_ROWS), vocabulary)
    decoded_rows = values(
        encoded_df.select("doc_id", decode("ids", vocabulary), "rank")
    )
    expected = sort_by_id((doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS)
    assert [row[:2] for row in decoded_rows if row[2] == 1] == expected
    assert {row[:2] for row in decoded_rows} == set(expected)
    assert encode(documents(spark, []), vocabulary).isEmpty()


def test_decode_handles_null_control_and_invalid_ids(spark, vocabulary, model):
    text = "Decoded  as written: 東京𠮷\n"
    id_lists = [
        model.encode(text),
        None,
        [],
        [1, None, -5, 10**6, *model.encode("ok"), 2],
        [model.piece_to_id("<0xFF>")],
    ]
    assert apply_column_function(
        spark, lambda ids: decode(ids, vocabulary), id_lists, "array<int>"
    ) == [text, None, "", "ok", "\ufffd"]


def test_all_sample_documents_round_trip(spark, tables):
    summary_df = piece_segmentations(spark, tables).agg(
        count_if(col("rank") == 1), every("round_trip")
    )
    assert values(summary_df) == [(len(read_rows(tables, "documents")), True)]
