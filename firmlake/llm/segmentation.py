"""N-best SentencePiece encoding and decoding of full texts.

A text's lattice splits into independent segments at byte boundaries that no piece can span, roughly word boundaries.
Forward Viterbi runs once per distinct segment in a batch. A text's n best paths differ from its best path only in the
n - 1 segments with the smallest cost gap between their best and second-best paths, so the backward A* search visits
only those segments and is still exact.
"""

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct

from firmlake.llm.batches import (
    Words,
    to_list_array,
    sizes_to_offsets,
    chunk_by_size,
    chunk_texts,
    get_utf8_buffers,
)
from firmlake.llm.lattice import COST_UNIT, NO_PATH_COST, Lattice, Vocabulary
from firmlake.operators.skew import repartition_if_small

N_BEST = 3
_DICTIONARY_BYTES = 16 * 2**20
_LATTICE_BYTES = 2**16
_OUTPUT_BYTES = 2**19


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    n_best: int = N_BEST,
    keep_cols: Sequence[str] = ("doc_id",),
    verify: bool = False,
) -> DataFrame:
    """Return each text's n-best segmentations as ``keep_cols``, a 1-based ``rank``, ``score`` and piece ``ids``.

    The score is a natural log probability, and ties are broken deterministically. The only normalisation is a leading
    space, so every segmentation decodes to exactly the original text. A text with fewer than ``n_best`` segmentations
    produces fewer rows; null or empty text produces one row with empty ``ids``. ``verify`` adds a ``round_trip``
    column indicating whether the ids decode back to the text.
    """
    if n_best < 1:
        raise ValueError(f"n_best must be 1 or more, got {n_best}")

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in chunk_texts(batch["text"], _DICTIONARY_BYTES)
        ):
            segments = _split_segments(rows["text"], vocabulary)
            segment_paths = _SegmentPaths(segments.distinct, vocabulary)
            for chunk in chunk_texts(rows["text"], _OUTPUT_BYTES):
                indices, ranks, costs, paths = zip(
                    *segment_paths.n_best(segments.of_texts(chunk), n_best), strict=True
                )
                source_rows = rows[chunk].take(pa.array(indices))
                ids = to_list_array(
                    np.array([len(path) for path in paths]), np.concatenate(paths)
                )
                columns = {
                    "rank": pa.array(ranks, pa.int32()),
                    "score": -np.array(costs) * COST_UNIT,
                    "ids": ids,
                }
                if verify:
                    columns["round_trip"] = pc.equal(
                        _decode_pieces(ids, vocabulary),
                        source_rows["text"].fill_null(""),
                    )
                yield pa.record_batch({"kept": source_rows["kept"], **columns})

    texts = repartition_if_small(
        docs.select(struct(*keep_cols).alias("kept"), "text"), docs
    )
    result_ddl = "rank int, score double, ids array<int>" + (
        ", round_trip boolean" if verify else ""
    )
    encoded = texts.mapInArrow(
        encode_partition, f"{texts.select('kept').schema.toDDL()}, {result_ddl}"
    )
    return encoded.select("kept.*", *encoded.columns[1:])


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode piece ids to text and remove the leading space.

    Null input returns null. Control pieces, null ids and out-of-vocabulary ids are skipped, and invalid UTF-8 bytes
    are replaced with U+FFFD.
    """

    @arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        chunks = chunk_by_size(
            id_lists.value_lengths().fill_null(0).to_numpy(), _OUTPUT_BYTES
        )
        return pa.concat_arrays(
            [_decode_pieces(id_lists[chunk], vocabulary) for chunk in chunks]
        )

    return decode_udf((col(ids) if isinstance(ids, str) else ids).cast("array<int>"))


def _decode_pieces(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    vocab_size = len(vocabulary.surfaces)
    piece_ids = np.minimum(
        id_lists.flatten().fill_null(vocab_size).to_numpy().view(np.uint32), vocab_size
    )
    data, offsets = get_utf8_buffers(
        pa.concat_arrays([vocabulary.surfaces, pa.array([b""])]).take(piece_ids)
    )
    bounds = offsets[
        sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    ].tolist()
    texts = [
        str(data[span], "utf-8", "replace").removeprefix(" ")
        for span in map(slice, bounds, bounds[1:])
    ]
    return pa.array(
        texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
    )


def _split_segments(texts: pa.Array, vocabulary: Vocabulary) -> Words:
    """Prepend a space to each non-empty text and split it at every byte boundary that no piece can span."""
    texts = texts.cast(pa.string()).fill_null("")
    data, offsets = get_utf8_buffers(
        pc.binary_join_element_wise(pc.if_else(pc.equal(texts, ""), "", " "), texts, "")
    )
    is_boundary = np.ones(len(data) + 1, bool)
    for start in range(0, len(data), _OUTPUT_BYTES):
        chunk = data[start : start + _OUTPUT_BYTES + 1].astype(np.uint16)
        is_boundary[start + 1 : start + len(chunk)] = ~vocabulary.joined[
            chunk[:-1] << 8 | chunk[1:]
        ]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    segments = pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )
    encoded = segments.dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(bounds, offsets)
    )


class _SegmentPaths:
    """The best path for each distinct segment, with its cost and the cost gap to the second-best path."""

    def __init__(self, segments: pa.Array, vocabulary: Vocabulary):
        results = [
            (
                pa.array([], pa.list_(pa.int32())),
                np.empty(0, np.int64),
                np.empty(0, np.int64),
            )
        ]
        for chunk in chunk_texts(segments, _LATTICE_BYTES):
            lattice = Lattice(segments[chunk], vocabulary)
            results.append((*lattice.best_paths(), lattice.costs))
        paths, cost_gaps, costs = zip(*results, strict=True)
        self.paths = pa.concat_arrays(paths)
        self.detours = np.concatenate(cost_gaps)
        self.costs = np.concatenate(costs)
        self.vocabulary = vocabulary

    def n_best(
        self, texts: Words, n: int
    ) -> Iterator[tuple[int, int, int, np.ndarray]]:
        """Yield (text index, rank, cost, piece ids) for the ``n`` lowest-cost paths through each text."""
        best_paths = self.paths.take(texts.codes)
        ids = best_paths.values.to_numpy()
        id_offsets = best_paths.offsets.to_numpy()
        costs = np.diff(
            sizes_to_offsets(self.costs[texts.codes])[texts.offsets]
        ).tolist()
        candidates = self._contested(texts, n - 1)
        lattice = Lattice(texts.distinct.take(texts.codes[candidates]), self.vocabulary)
        edge_pieces = lattice.pieces.tolist()
        edge_segments = lattice.owners[lattice.starts].tolist()
        candidate_offsets = np.searchsorted(candidates, texts.offsets).tolist()
        bounds = id_offsets[texts.offsets].tolist()
        id_ranges = list(
            zip(
                id_offsets[candidates].tolist(),
                id_offsets[candidates + 1].tolist(),
                strict=True,
            )
        )

        for i, cost in enumerate(costs):
            for rank, (cost_gap, edges) in enumerate(
                islice(
                    lattice.paths(candidate_offsets[i], candidate_offsets[i + 1]), n
                ),
                1,
            ):
                replacements: dict[int, list[int]] = {}
                for edge in edges:
                    replacements.setdefault(edge_segments[edge], []).append(
                        edge_pieces[edge]
                    )
                parts, cursor = [], bounds[i]
                for segment, replacement in replacements.items():
                    parts += [ids[cursor : id_ranges[segment][0]], replacement]
                    cursor = id_ranges[segment][1]
                yield i, rank, cost + cost_gap, np.concatenate(
                    [*parts, ids[cursor : bounds[i + 1]]], dtype=np.int32
                )

    def _contested(self, texts: Words, count: int) -> np.ndarray:
        """Return the sorted positions of up to ``count`` segments per text with the smallest second-best cost gap."""
        cost_gaps = self.detours[texts.codes]
        non_empty = texts.sizes > 0
        starts = texts.offsets[:-1][non_empty]
        sizes = texts.sizes[non_empty]
        is_candidate = np.zeros(len(cost_gaps), bool)
        for _ in range(count):
            min_positions = np.flatnonzero(
                cost_gaps == np.repeat(np.minimum.reduceat(cost_gaps, starts), sizes)
            )
            selected = min_positions[np.searchsorted(min_positions, starts)]
            is_candidate[selected[cost_gaps[selected] < NO_PATH_COST]] = True
            cost_gaps[selected] = NO_PATH_COST
        return np.flatnonzero(is_candidate)
