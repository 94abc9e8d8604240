"""Finding and masking personal data: e-mail and IP addresses, card and phone numbers.

Patterns find the standard spellings. A character-level BiLSTM-CRF, trained from labelled spans, reads every character
of every text and adds the spans that they miss.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, xxhash64

from firmlake.llm.batches import sizes_to_offsets, chunk_texts
from firmlake.llm.pii_patterns import (
    PII_KINDS,
    Span,
    sort_spans,
    is_plausible_pii,
    pattern_spans,
)
from firmlake.llm.pii_training import (
    NUMERIC,
    PLAIN,
    Snippet,
    extract_snippets,
    generate_training_batches,
)
from firmlake.llm.tagger import MARGIN, Tagger, encode_symbols
from firmlake.sources.files import materialized

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, learned: boolean>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "learned": pa.bool_(),
        }
    )
)
_CHUNK_BYTES = 2**20
_WORD = re.compile(r"\S+")


@dataclass(frozen=True)
class TaggerSettings:
    """The tagger is fitted on at most ``snippets_per_kind`` examples of each kind and of two kinds of clean text."""

    snippets_per_kind: int = 1000
    hidden: int = 12
    steps: int = 1200


def train_tagger(
    docs: DataFrame,
    spans: str | None = None,
    settings: TaggerSettings = TaggerSettings(),
) -> Tagger:
    """Learn from each ``text`` and the column ``spans``, which lists its labels as ``kind``, ``start`` and ``end``.

    Without that column the patterns do the labelling. If there is no span to learn from, the tagger adds none.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[part]
            for batch in batches
            for part in chunk_texts(batch["text"], _CHUNK_BYTES)
        ):
            texts = rows["text"].fill_null("").to_pylist()
            labelled = (
                map(_labels_to_spans, rows["spans"].to_pylist())
                if spans
                else map(pattern_spans, texts)
            )
            found = {
                snippet
                for text, own in zip(texts, labelled, strict=True)
                for snippet in extract_snippets(text, own)
            }
            if found:
                yield pa.record_batch(
                    [pa.array(values) for values in zip(*found, strict=True)],
                    list(Snippet._fields),
                )

    texts = docs.select("text", *([col(spans).alias("spans")] if spans else []))
    snippets = texts.mapInArrow(
        cut, ", ".join(f"{name} string" for name in Snippet._fields)
    )
    snippets = materialized(snippets.distinct())
    samples = (
        snippets.filter(col("kind") == kind)
        .orderBy(xxhash64(*Snippet._fields))
        .limit(settings.snippets_per_kind)
        for kind in (*PII_KINDS, PLAIN, NUMERIC)
    )
    sample = [Snippet(*row) for row in reduce(DataFrame.union, samples).collect()]
    tagger = Tagger.untrained(len(PII_KINDS) + 1, settings.hidden)
    if any(snippet.kind in PII_KINDS for snippet in sample):
        tagger.train(generate_training_batches(sample), settings.steps)
    return tagger


def detect_pii_spans(text: Column | str, tagger: Tagger) -> Column:
    """A text's spans by start, then kind: ``kind``, ``start`` and exclusive ``end`` in code points, and ``learned``.

    Every span of the patterns stays, with ``learned`` false; those of different kinds may overlap. The tagger's spans
    are added where they overlap none and pass their kind's check. A null or empty text has no spans.
    """

    def listed(_text: str, found: list[Span], learned: list[Span]) -> list[tuple]:
        added = set(learned)
        return [(*span, span in added) for span in sort_spans(found + learned)]

    return _apply_span_udf(text, tagger, listed, SPANS_SCHEMA, _ARROW_SPANS_TYPE)


def redact_pii(text: Column | str, tagger: Tagger) -> Column:
    """A text with each of its ``personal_spans`` replaced by a mark such as ``[EMAIL]``. Null stays null.

    Spans that overlap go under the first one's mark.
    """

    def masked(whole: str | None, found: list[Span], learned: list[Span]) -> str | None:
        parts, done = [], 0
        for kind, start, end in sort_spans(found + learned):
            if start >= done:
                parts += [whole[done:start], f"[{kind.upper()}]"]
            done = max(done, end)
        return "".join([*parts, whole[done:]]) if parts else whole

    return _apply_span_udf(text, tagger, masked, "string", pa.string())


def predict_spans(texts: Sequence[str], tagger: Tagger) -> list[list[Span]]:
    """The spans that the network alone sees in each text.

    Texts are read as one sequence, each from the start of a window and a margin apart, so that the result for a text
    does not depend on its neighbours.
    """
    padded = [text.ljust(Tagger.room_for(len(text)), "\n") for text in texts]
    offsets = sizes_to_offsets(np.array([len(text) for text in padded]))
    tags = tagger.tag(encode_symbols("".join(padded)))
    changes = np.flatnonzero(np.diff(tags, prepend=np.int8(0), append=np.int8(0)))
    spans: list[list[Span]] = [[] for _ in texts]
    for start, end, owner in zip(
        changes,
        changes[1:],
        np.searchsorted(offsets, changes + MARGIN // 2, "right") - 1,
    ):
        if tags[start] and owner < len(texts):
            first, last = (
                min(max(int(at - offsets[owner]), 0), len(texts[owner]))
                for at in (start, end)
            )
            if first < last:
                spans[owner].append(Span(PII_KINDS[tags[start] - 1], first, last))
    return spans


def _apply_span_udf(
    text: Column | str,
    tagger: Tagger,
    finish: Callable,
    kind: str,
    arrow_kind: pa.DataType,
) -> Column:
    """A column of ``finish(text, spans of the patterns, spans that the tagger adds)``."""

    def portion(texts: list[str | None]) -> pa.Array:
        filled = [whole or "" for whole in texts]
        results = []
        for original, whole, tagged in zip(
            texts, filled, predict_spans(filled, tagger), strict=True
        ):
            found = pattern_spans(whole)
            results.append(
                finish(
                    original,
                    found,
                    _filter_new_spans(whole, found, tagged) if tagged else [],
                )
            )
        return pa.array(results, arrow_kind)

    @arrow_udf(kind)
    def personal_data(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                portion(texts[part].to_pylist())
                for part in chunk_texts(texts, _CHUNK_BYTES)
            ]
        )

    return personal_data(text)


def _filter_new_spans(text: str, found: list[Span], tagged: list[Span]) -> list[Span]:
    """The tagged spans that are new and plausible. Values in a row may come as one span, so its words get a try too."""
    taken, added = np.zeros(len(text), bool), []
    for _, start, end in found:
        taken[start:end] = True

    def fits(span: Span) -> bool:
        return not taken[span.start : span.end].any() and is_plausible_pii(
            span.kind, text[span.start : span.end]
        )

    for span in tagged:
        words = (
            Span(span.kind, *word.span())
            for word in _WORD.finditer(text, span.start, span.end)
        )
        added += [span] if fits(span) else filter(fits, words)
    return added


def _labels_to_spans(labels: list[dict | None] | None) -> list[Span]:
    spans = (
        Span(*(label[field] for field in Span._fields))
        for label in labels or ()
        if label
    )
    return [span for span in spans if span.kind in PII_KINDS and None not in span]
