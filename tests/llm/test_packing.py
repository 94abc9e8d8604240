"""Tests for tokenization and sequence packing, checked against the underlying tokenizer and a reference bin packer."""

import math
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from firmlake.llm.packing import assemble_sequences, pack_sequences, assign_bins
from firmlake.llm.plans import WORD_TOKENIZER, packed_sequences, packing_manifest
from firmlake.llm.tables import get_tokenizer_path
from firmlake.llm.tokens import TextEncoder, tokenize_and_chunk
from tests.brute_force import read_rows
from tests.llm.support import EDGE_CASE_ROWS, sort_by_id, documents
from tests.support import values

FRAGMENTS = [
    *"aZ.,'sÉé×İΣ1 \n\x0b\x1c\x85\u00a0\u0301東",
    "word",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@cache
def loaded(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return tokenizer, TextEncoder(tokenizer.to_str())


def reference_chunks(rows, capacity):
    for doc_id, text in rows:
        token_ids = [
            *loaded(WORD_TOKENIZER)[0].encode(text or "", add_special_tokens=False).ids,
            1,
        ]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), np.array(
                chunk, "<u4"
            ).tobytes()


def compute_bin_loads(placements, capacity):
    """Return the total length per bin, sorted, asserting that items are contiguous and within capacity."""
    bins = defaultdict(list)
    for bin_id, offset, length in sorted(placements):
        assert offset == sum(bins[bin_id]) <= capacity - length
        bins[bin_id].append(length)
    return sorted(map(sum, bins.values()))


@pytest.mark.parametrize(
    "name, by_word", [(WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encoder_ids_match_tokenizer(name, by_word, texts):
    tokenizer, encoder = loaded(name)
    assert encoder.by_word == by_word
    actual = [
        token_ids
        for batch in encoder.encode(pa.array(texts))
        for token_ids in batch.to_pylist()
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@given(st.lists(st.integers(1, 30), max_size=40))
def test_assign_bins_pairs_large_items_and_uses_best_fit_for_small_items(lengths):
    large_items = sorted((length for length in lengths if length > 10), reverse=True)
    bin_loads = []
    while large_items:
        largest = large_items.pop(0)
        paired_length = next(
            (length for length in large_items if largest + length <= 30), 0
        )
        if paired_length:
            large_items.remove(paired_length)
        bin_loads.append(largest + paired_length)
    for length in sorted((length for length in lengths if length <= 10), reverse=True):
        best_fit_load = max(
            (load for load in bin_loads if load + length <= 30), default=0
        )
        if best_fit_load:
            bin_loads.remove(best_fit_load)
        bin_loads.append(best_fit_load + length)
    assert compute_bin_loads(
        zip(*assign_bins(lengths, 30), lengths, strict=True), 30
    ) == sorted(bin_loads)


def test_assign_bins_rejects_item_exceeding_capacity():
    with pytest.raises(ValueError, match="lengths"):
        assign_bins([31], 30)


def test_sample_chunks_match_reference_and_packing_is_near_optimal(spark, tables):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(tables, "documents")]
    packed_rows = values(packed_sequences(spark, tables))
    assert [row[:5] for row in packed_rows] == sorted(
        (*row[:4], zlib.crc32(row[4])) for row in reference_chunks(rows, 4096)
    )
    bin_loads = compute_bin_loads([(*row[5:], row[3]) for row in packed_rows], 4096)
    assert len(bin_loads) <= 1.005 * math.ceil(sum(bin_loads) / 4096)


def test_batched_packing_and_assembly_preserve_token_ids_for_edge_cases(spark):
    chunks_df = tokenize_and_chunk(
        documents(spark, EDGE_CASE_ROWS), get_tokenizer_path(WORD_TOKENIZER), 64, 1
    )
    packed_df = pack_sequences(
        chunks_df.selectExpr("*", "-1 AS offset", "-1 AS lot"), 64, lot_pieces=100
    )
    rows = values(packed_df.drop("lot"))
    assert [row[:5] for row in rows] == sort_by_id(reference_chunks(EDGE_CASE_ROWS, 64))
    chunks_by_sequence = defaultdict(list)
    for doc_id, _, _, length, token_ids, sequence_id, _ in sorted(
        rows, key=lambda row: row[5:]
    ):
        chunks_by_sequence[sequence_id].append((doc_id, length, token_ids))
    for sequence_id, token_ids, doc_ids, offsets in values(
        assemble_sequences(packed_df)
    ):
        expected_doc_ids, lengths, chunks = zip(
            *chunks_by_sequence.pop(sequence_id), strict=True
        )
        assert (token_ids, doc_ids, offsets) == (
            b"".join(chunks),
            list(expected_doc_ids),
            [0, *accumulate(lengths[:-1])],
        )
    assert not chunks_by_sequence
    assert packing_manifest(documents(spark, [])).isEmpty()
