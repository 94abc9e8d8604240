"""Lexicon term matching, and mining of terms that predict a label.

A term is a lowercase word or a prefix with a trailing wildcard: ``idiot*`` matches any word starting with ``idiot``.
"""

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, count_if

from firmlake.llm.batches import Words, to_list_array, chunk_texts, get_utf8_buffers

STEM_LENGTHS = range(3, 9)
CHUNK_BYTES = 4 * 2**20
_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)
# Non-ASCII quotes and punctuation to trim from both ends of each word.
_UNICODE_PUNCTUATION = "¡¿«»‘’“”„…–—、。！？"
# Maximum number of distinct matching words counted per term in a single text.
_MAX_EVIDENCE = 3
_MAX_TERM_LENGTH = 64


def plain_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words, treating ASCII punctuation as whitespace."""
    data, offsets = get_utf8_buffers(texts.fill_null(""))
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(data.tobytes().translate(_NORMALIZATION_TABLE)),
    ]
    words = Words.split(pa.Array.from_buffers(pa.string(), len(texts), buffers))
    return Words(
        pc.utf8_trim(pc.utf8_lower(words.distinct), _UNICODE_PUNCTUATION),
        words.codes,
        words.offsets,
    )


def match_terms(words: pa.Array, terms: Sequence[str]) -> pa.ListArray:
    """Return the indices of the distinct terms that each word matches."""
    indices_by_length: dict[int | None, list[int]] = {None: []}
    for index, term in enumerate(terms):
        indices_by_length.setdefault(
            len(term) - 1 if term.endswith("*") else None, []
        ).append(index)
    columns = []
    for prefix_length, indices in indices_by_length.items():
        patterns = pa.array(
            [terms[index].removesuffix("*") for index in indices], pa.string()
        )
        keys = (
            words
            if prefix_length is None
            else pc.utf8_slice_codeunits(words, 0, prefix_length)
        )
        columns.append(
            np.array([*indices, -1], np.int32)[
                pc.index_in(keys, patterns).fill_null(-1).to_numpy()
            ]
        )
    matches = np.stack(columns, axis=1)
    return to_list_array((matches >= 0).sum(axis=1), matches[matches >= 0])


def collect_term_evidence(words: Words, matches: pa.ListArray) -> pa.ListArray:
    """Return each text's matched term indices, once per distinct matching word and up to ``_MAX_EVIDENCE`` times."""
    match_indices = np.flatnonzero(
        (matches.value_lengths().to_numpy() > 0)[words.codes]
    )
    pairs = np.sort(
        words.owners[match_indices].astype(np.int64) << 32 | words.codes[match_indices]
    )
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    term_lists = matches.take(pairs & 0xFFFFFFFF)
    hits = np.sort(
        pairs[term_lists.value_parent_indices().to_numpy()] >> 32 << 32
        | term_lists.flatten().to_numpy()
    )
    hits = np.delete(
        hits,
        _MAX_EVIDENCE + np.flatnonzero(hits[_MAX_EVIDENCE:] == hits[:-_MAX_EVIDENCE]),
    )
    return to_list_array(
        np.bincount(hits >> 32, minlength=len(words.sizes)),
        (hits & 0xFFFFFFFF).astype(np.int32),
    )


def mine_terms(
    examples: DataFrame, min_evidence: float, max_terms: int, max_candidates: int
) -> dict[str, float]:
    """Return terms that predict ``label`` 1 in a bounded sample of ``text`` rows, with their evidence, best first.

    A term's evidence is the log-likelihood ratio, in nats, of its occurrences against the base rate. Spark counts all
    terms and keeps the top candidates, which are then selected greedily. Selecting a term halves the weight of the
    texts it matches, so the rare words of one heavily duplicated text are not all selected.
    """
    counts = examples.mapInArrow(
        _count_terms, "term string, marked bigint, unmarked bigint"
    )
    counts = counts.groupBy("term").agg(
        F.sum("marked").alias("marked"), F.sum("unmarked").alias("unmarked")
    )
    num_positives, num_examples = examples.agg(
        count_if(col("label") == 1), count("*")
    ).first()
    if num_positives in (0, num_examples):
        return {}
    prior = num_positives / num_examples
    pos_count = col("marked")
    neg_count = col("unmarked")
    smoothed_odds = pos_count / (neg_count + 5)
    candidates = counts.filter(
        (pos_count >= 3)
        & (pos_count > neg_count)
        & (F.length("term") <= _MAX_TERM_LENGTH)
    )
    candidates = (
        candidates.orderBy(smoothed_odds.desc(), "term").limit(max_candidates).toArrow()
    )
    terms = candidates["term"].to_pylist()
    neg_support = candidates["unmarked"].to_numpy()

    @arrow_udf("array<int>")
    def match_candidate_terms(texts: pa.Array) -> pa.Array:
        chunks = map(
            plain_words, (texts[chunk] for chunk in chunk_texts(texts, CHUNK_BYTES))
        )
        return pa.concat_arrays(
            [
                collect_term_evidence(words, match_terms(words.distinct, terms))
                for words in chunks
            ]
        )

    matches = (
        examples.filter(col("label") == 1)
        .select(match_candidate_terms("text"))
        .toArrow()[0]
        .combine_chunks()
    )
    text_indices = matches.value_parent_indices().to_numpy()
    term_indices = matches.flatten().to_numpy()
    weights = np.ones(len(matches))
    is_available = np.ones(len(terms), bool)
    selected = {}
    while is_available.any() and len(selected) < max_terms:
        pos_support = np.bincount(term_indices, weights[text_indices], len(terms))
        rate = np.clip(
            pos_support / np.maximum(pos_support + neg_support, 1e-9), prior, 1 - 1e-9
        )
        evidence = (
            pos_support * np.log(rate / prior)
            + neg_support * np.log((1 - rate) / (1 - prior))
        ) * (rate >= 0.5)
        best_index = int(np.argmax(evidence * is_available))
        if evidence[best_index] < min_evidence or not is_available[best_index]:
            break
        selected[terms[best_index]], is_available[best_index] = (
            float(evidence[best_index]),
            False,
        )
        weights[text_indices[term_indices == best_index]] /= 2
    return selected


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[chunk]
        for batch in batches
        for chunk in chunk_texts(batch["text"], CHUNK_BYTES)
    ):
        words = plain_words(rows["text"])
        lengths = pc.utf8_length(words.distinct).to_numpy()
        stems = (
            pc.utf8_replace_slice(words.distinct, length, 2**30, "*")
            for length in STEM_LENGTHS
        )
        terms = pa.concat_arrays([words.distinct, *stems]).dictionary_encode()
        has_min_length = lengths[:, None] >= [1, *STEM_LENGTHS]
        codes = terms.indices.to_numpy().reshape(-1, len(lengths)).T[has_min_length]
        evidence = collect_term_evidence(
            words, to_list_array(has_min_length.sum(axis=1), codes)
        )
        hits_by_label = (
            evidence.filter(pc.equal(rows["label"], label)).flatten().to_numpy()
            for label in (1, 0)
        )
        pos_counts, neg_counts = (
            np.bincount(hits, minlength=len(terms.dictionary)) for hits in hits_by_label
        )
        term_counts = pa.record_batch(
            {"term": terms.dictionary, "marked": pos_counts, "unmarked": neg_counts}
        )
        yield term_counts.filter(pos_counts + neg_counts > 0)
