"""Tokenize text with a ``tokenizers`` file and split the token ids into chunks that fit a training sequence."""

import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from firmlake.llm.batches import Words, sizes_to_offsets, concat_ranges, chunk_texts
from firmlake.operators.skew import repartition_if_small

ID_BYTES = 4
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_DICTIONARY_BYTES = 32 * 2**20
_OUTPUT_BYTES = 2**20
_WORDS_PER_CALL = 4096
_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_ALPHABET = "".join(re.findall(_LETTER, bytes(range(256)).decode("latin-1")))
_PROBE_TEXT = f" The QUICK fox's Den, déjà, vu.\n\tIt costs 1,250.50  Euros... ÉTÉ 東京, a.b, {_ALPHABET}. "


class TextEncoder:
    """Encodes text as token ids without adding special tokens.

    A probe text detects whether the tokenizer ignores case and whitespace and encodes each word independently.
    If so, each distinct word in a batch is tokenized only once, which is several times faster.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.spellings = {
            ord(letter): self._as_model_sees(letter) for letter in _ALPHABET
        }
        probe = pa.array([_PROBE_TEXT])
        words = Words.split(probe)
        self.by_word = words.expand(self._word_ids(words.distinct)).equals(
            self._plain(probe)
        )

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token ids of each text in small batches, preserving input order."""
        texts = texts.fill_null("")
        if not self.by_word:
            yield from (
                self._plain(texts[chunk]) for chunk in chunk_texts(texts, _OUTPUT_BYTES)
            )
            return
        for dictionary_chunk in chunk_texts(texts, _DICTIONARY_BYTES):
            words = Words.split(texts[dictionary_chunk])
            word_ids = self._word_ids(words.distinct)
            yield from (
                words.of_texts(chunk).expand(word_ids)
                for chunk in chunk_texts(texts[dictionary_chunk], _OUTPUT_BYTES)
            )

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word.

        Latin-letter words are lowercased, split from any trailing period or comma, and passed directly to the model.
        """
        is_simple_word = pc.match_substring_regex(words, f"^{_LETTER}+[.,]?$")
        normalized = pc.replace_substring(
            pc.replace_substring(pc.utf8_lower(words), ".", " ."), ",", " ,"
        )
        segments = Words.split(pc.if_else(is_simple_word, normalized, words))
        is_latin = pc.match_substring_regex(segments.distinct, f"^{_LETTER}+$")
        id_batches = []
        for encode, mask in (
            (self._direct, is_latin),
            (self._plain, pc.invert(is_latin)),
        ):
            group = segments.distinct.filter(mask)
            id_batches += [
                encode(group.slice(start, _WORDS_PER_CALL))
                for start in range(0, len(group), _WORDS_PER_CALL)
            ]
        inverse_order = np.argsort(
            np.argsort(~is_latin.to_numpy(zero_copy_only=False), kind="stable")
        )
        return segments.expand(pa.concat_arrays(id_batches).take(inverse_order))

    def _direct(self, words: pa.Array) -> pa.ListArray:
        normalized = (word.translate(self.spellings) for word in words.to_pylist())
        return pa.array(
            [
                [token.id for token in tokens]
                for tokens in map(self.tokenizer.model.tokenize, normalized)
            ],
            _TOKEN_IDS_TYPE,
        )

    def _as_model_sees(self, letter: str) -> str:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer else letter
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter))
            if pre_tokenizer
            else letter
        )

    def _plain(self, texts: pa.Array) -> pa.ListArray:
        encodings = self.tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)


def tokenize_and_chunk(
    docs_df: DataFrame, tokenizer_path: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each, and split those longer than ``max_length`` into chunks.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (packed little-endian unsigned 32-bit integers). Null or empty text yields only ``eos_id``. The tokenizer
    file is read on the driver and shipped to executors in the task closure.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_json)
        for batch in batches:
            offset = 0
            for token_ids in encoder.encode(batch["text"]):
                yield _build_chunk_batch(
                    batch["doc_id"].slice(offset, len(token_ids)),
                    token_ids,
                    max_length,
                    eos_id,
                )
                offset += len(token_ids)

    schema = f"{docs_df.select('doc_id').schema.toDDL()}, piece int, start bigint, length bigint, ids binary"
    return repartition_if_small(docs_df.select("doc_id", "text"), docs_df).mapInArrow(
        tokenize, schema
    )


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: pa.ListArray, max_length: int, eos_id: int
) -> pa.RecordBatch:
    doc_lengths = token_ids.value_lengths().to_numpy().astype(np.int64)
    flat_ids = np.insert(
        token_ids.flatten().to_numpy(), np.cumsum(doc_lengths), eos_id
    ).astype("<u4")
    chunk_counts = doc_lengths // max_length + 1
    doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    chunk_lengths = np.minimum(
        doc_lengths[doc_indices] + 1 - chunk_indices * max_length, max_length
    )
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(chunk_lengths * ID_BYTES).astype(np.int32)),
        pa.py_buffer(flat_ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * max_length,
            "length": chunk_lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(chunk_lengths), buffers),
        }
    )
