"""Exact similarity joins on names, without comparing all pairs.

Names are rows of ``block`` and ``name``; only names in the same block are compared. Their similarity is the
Jaccard index of their trigram sets, as ``functions.names.trigrams`` defines them.

Each name's trigrams are sorted by ascending frequency. The overlap of two names lies in the *suffixes* of those
lists, from the rarest shared trigram onwards, and only long suffixes can reach the threshold (prefix and positional
filtering: Xiao, Wang, Lin and Yu, WWW 2008). Suffixes are therefore joined on their first trigram. Two
optimisations keep that join small when this trigram is common:

* Equal suffixes are deduplicated. The rest of such a suffix is even more common, so the thousands of names that
  end in ``キャピタル`` collapse to a few rows.
* The join key also includes the next shared trigram, so each suffix is emitted once per possible second trigram.

Suffixes and their pairs far outnumber the names, so only names are stored and shuffled. They are grouped into
*tiles*: small blocks share a tile, and a large block is partitioned by suffix join key (the *signature*). A name is
sent only to the partitions that its own suffixes hash to, however many the block has, and is expanded there.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    col,
    count_if,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from firmlake.functions.names import jaccard_similarity
from firmlake.sources.files import materialized

# Number of most frequent trigrams to rank. The rest count as equally rare: any fixed order gives exact results.
_RANKED_TRIGRAMS = 100_000
# A trigram is common if it occurs in more than this many indexed names.
_COMMON_COUNT = 400
# Names with more trigrams than this have too many possible second trigrams to enumerate.
_LONG_NAME = 64
# Target number of indexed names per partition of a block.
_NAMES_PER_PART = 100_000
# A tile's index or query side is sliced above this row count; each slice is paired with every slice of the other side.
_ROWS_PER_SLICE = 200_000
# Approximate number of suffixes, pairs or trigrams that a task expands per batch.
_STEP = 2**17
_CODE_POINT_BITS = 21
_MATCH = ["name", "block", "id"]


class NameIndex:
    """A similarity index over names with an ``id``, partitioned into tiles once and reused across searches."""

    def __init__(self, names: DataFrame, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, got {threshold}"
            )
        self.threshold = threshold
        sc = names.sparkSession.sparkContext
        names = materialized(names.select(*_MATCH))
        self._frequencies = sc.broadcast(_frequencies(names))
        self._shared_tiles = 4 * max(
            sc.defaultParallelism, names.count() // _NAMES_PER_PART
        )
        partition_counts = names.groupBy("block").agg(
            ceil(F.count("*") / _NAMES_PER_PART).alias("width")
        )
        self._widths = materialized(partition_counts.filter(col("width") > 1))
        self._names = self._placed(
            names.orderBy("id").withColumn("rank", monotonically_increasing_id())
        )

    def best_matches(self, queries: DataFrame) -> DataFrame:
        """Find each query's most similar name at or above the threshold, breaking ties by lowest id.

        Returns the query's ``block`` and ``name``, the match's ``id`` and the ``similarity``.
        """
        pairs = self._probe(queries, best_only=True)
        closest = F.min(struct((-col("similarity")).alias("distance"), "id"))
        return pairs.groupBy("name", "block").agg(
            closest["id"].alias("id"), F.max("similarity").alias("similarity")
        )

    def all_matches(self, queries: DataFrame) -> DataFrame:
        """Find every match at or above the threshold, with the same schema as ``best_matches``."""
        return (
            self._probe(queries, best_only=False)
            .groupBy(*_MATCH)
            .agg(F.max("similarity").alias("similarity"))
        )

    def _probe(self, queries: DataFrame, best_only: bool) -> DataFrame:
        """Pair queries with indexed names whose suffixes reach the threshold. Tiles without a query are not shuffled.

        The similarity is exact when the suffixes start at the rarest shared trigram, and a lower bound otherwise.
        """
        frequencies = self._frequencies
        threshold = self.threshold
        is_indexed = col("rank").isNotNull()
        rows = self._names.unionByName(
            self._placed(queries.select("name", "block")), allowMissingColumns=True
        )
        slice_counts = rows.groupBy("tile").agg(
            *(
                ceil(count_if(side) / _ROWS_PER_SLICE)
                for side in (is_indexed, ~is_indexed)
            )
        )
        tiles = slice_counts.toDF("tile", "index_slices", "query_slices").filter(
            "index_slices > 0 AND query_slices > 0"
        )

        def assign_slices(is_sliced_side: Column, count: str) -> Column:
            hashed_slice = array(pmod(xxhash64("name", "rank"), col(count)))
            return explode(
                when(is_sliced_side, hashed_slice).otherwise(
                    sequence(lit(0), col(count) - 1)
                )
            )

        def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from _find_tile_matches(
                pa.Table.from_batches(batches), frequencies.value, threshold, best_only
            )

        return (
            rows.join(broadcast(tiles), "tile")
            .withColumn("index_slice", assign_slices(is_indexed, "index_slices"))
            .withColumn("query_slice", assign_slices(~is_indexed, "query_slices"))
            .drop("index_slices", "query_slices")
            .groupBy("tile", "index_slice", "query_slice")
            .applyInArrow(
                search_tile,
                rows.select(
                    *_MATCH, lit(None).cast("double").alias("similarity")
                ).schema,
            )
        )

    def _placed(self, names: DataFrame) -> DataFrame:
        """Assign names to tiles, with one row per partition (``part``, out of ``width``) that a name has a suffix in."""
        frequencies = self._frequencies
        threshold = self.threshold
        is_partitioned = col("width") > 1

        @arrow_udf("array<bigint>")
        def get_partition_ids(texts: pa.Array, partition_counts: pa.Array) -> pa.Array:
            num_partitions = partition_counts.to_numpy()
            suffixes = _iter_suffixes(
                _encode_trigrams(texts.to_pylist(), frequencies.value), threshold
            )
            assignments = [
                (row_idx, signature % num_partitions[row_idx])
                for row_idx, signature, _, _ in suffixes
            ]
            return _sorted_sets(*np.concatenate(assignments, axis=1), len(texts))

        with_width = (
            names.dropna(subset="block")
            .join(broadcast(self._widths), "block", "left")
            .fillna({"width": 1})
        )
        # In a single-partition block every text maps to the same partition, so skip expanding the name.
        partition_ids = get_partition_ids(
            when(is_partitioned, col("name")).otherwise(""), "width"
        )
        with_partitions = materialized(
            with_width.withColumns(
                {"parts": partition_ids, "block_text": to_json(struct("block"))}
            )
        )
        shared_tile = pmod(xxhash64("block"), lit(self._shared_tiles))
        tile = when(is_partitioned, xxhash64("block", "part")).otherwise(shared_tile)
        return (
            with_partitions.withColumn("part", explode("parts"))
            .withColumn("tile", tile)
            .drop("parts")
        )


def _find_tile_matches(
    rows: pa.Table, frequencies: pa.Table, threshold: float, best_only: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the matches between a tile's queries and its indexed names, which have a ``rank`` in id order."""
    rows = rows.sort_by("rank").combine_chunks()
    grams = _encode_trigrams(rows["name"].to_pylist(), frequencies)
    first_query = len(rows) - rows["rank"].null_count
    query_suffixes, index_suffixes = _get_tile_suffixes(
        rows, grams, threshold, first_query
    )
    # Encode trigrams by their position among the query trigrams. All others map to 0, since they match no query.
    query_trigrams = grams[first_query:].flatten()
    trigrams = pc.index_in(grams.values, query_trigrams).fill_null(-1).to_numpy() + 1
    query_keys = np.sort(
        (grams.value_parent_indices().to_numpy() << 32 | trigrams)[
            -len(query_trigrams) :
        ]
    )
    sorted_suffixes, run_starts = _group_equal_suffixes(index_suffixes, trigrams)
    run_lengths = np.diff(run_starts, append=len(sorted_suffixes))

    def build_match_batches(
        query_idx: np.ndarray, match_idx: np.ndarray, similarity: np.ndarray
    ) -> list[pa.RecordBatch]:
        matches = (
            rows.select(["name", "block"])
            .take(query_idx)
            .append_column("id", rows["id"].take(match_idx))
        )
        return matches.append_column("similarity", pa.array(similarity)).to_batches()

    for query_idx, run_idx, similarity in _find_similar_pairs(
        query_suffixes,
        sorted_suffixes.take(run_starts),
        trigrams,
        query_keys,
        threshold,
    ):
        if best_only:
            match_idx = sorted_suffixes.owner[run_starts[run_idx]]
            order = np.lexsort((match_idx, -similarity, query_idx))
            best = order[np.diff(query_idx[order], prepend=-1) != 0]
            yield from build_match_batches(
                query_idx[best], match_idx[best], similarity[best]
            )
        else:
            for pair_idx, suffix_idx in _expand_ranges(
                run_starts[run_idx], run_lengths[run_idx]
            ):
                yield from build_match_batches(
                    query_idx[pair_idx],
                    sorted_suffixes.owner[suffix_idx],
                    similarity[pair_idx],
                )


def _find_similar_pairs(
    query_suffixes: np.recarray,
    index_suffixes: np.recarray,
    trigrams: np.ndarray,
    query_keys: np.ndarray,
    threshold: float,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the query row, position in ``index_suffixes`` and similarity of the pairs that reach the threshold.

    ``index_suffixes`` must be sorted by signature. ``query_keys`` holds sorted (query row, trigram) pairs, packed
    with the row in the upper 32 bits.
    """
    low, high = (
        np.searchsorted(index_suffixes.signature, query_suffixes.signature, side)
        for side in ("left", "right")
    )
    for query_pos, index_pos in _expand_ranges(low, high - low):
        # Each bit in which the masks differ implies at least one trigram that only one of the suffixes has.
        hamming_distance = np.bitwise_count(
            query_suffixes.bits[query_pos] ^ index_suffixes.bits[index_pos]
        )
        query_length = query_suffixes.length[query_pos]
        index_length = index_suffixes.length[index_pos]
        max_overlap = np.minimum(
            np.minimum(query_length, index_length),
            (query_length + index_length - hamming_distance) // 2,
        )
        is_candidate = (
            jaccard_similarity(
                max_overlap,
                query_suffixes.whole[query_pos],
                index_suffixes.whole[index_pos],
            )
            >= threshold
        )
        query = query_suffixes.take(query_pos[is_candidate])
        candidate = index_suffixes.take(index_pos[is_candidate])

        overlap = np.ones(len(query))
        for pair_idx, position in _expand_ranges(
            candidate.resume, candidate.length - 1
        ):
            probe_keys = query.owner[pair_idx] << 32 | trigrams[position]
            overlap += np.bincount(
                pair_idx,
                query_keys.take(np.searchsorted(query_keys, probe_keys), mode="clip")
                == probe_keys,
                len(overlap),
            )
        similarity = jaccard_similarity(overlap, query.whole, candidate.whole)
        is_match = (
            (similarity >= threshold)
            & (query.head == candidate.head)
            & (query.block == candidate.block)
        )
        yield query.owner[is_match], index_pos[is_candidate][is_match], similarity[
            is_match
        ]


def _group_equal_suffixes(
    suffixes: np.recarray, trigrams: np.ndarray
) -> tuple[np.recarray, np.ndarray]:
    """Return the suffixes sorted by signature and the start of each run of equal ones, preserving order within runs."""
    suffixes = suffixes.take(
        np.lexsort((suffixes.bits, suffixes.whole, suffixes.signature))
    )
    fingerprints = suffixes[["signature", "block", "head", "whole", "length", "bits"]]
    possible_duplicates = np.flatnonzero(fingerprints[1:] == fingerprints[:-1]) + 1
    is_run_start = np.ones(len(suffixes), bool)
    is_run_start[possible_duplicates] = False
    offset_from_previous = (
        suffixes.resume[possible_duplicates] - suffixes.resume[possible_duplicates - 1]
    )
    for idx, position in _expand_ranges(
        suffixes.resume[possible_duplicates], suffixes.length[possible_duplicates] - 1
    ):
        is_run_start[
            possible_duplicates[
                idx[
                    trigrams[position] != trigrams[position - offset_from_previous[idx]]
                ]
            ]
        ] = True
    return suffixes, np.flatnonzero(is_run_start)


def _get_tile_suffixes(
    rows: pa.Table, grams: pa.ListArray, threshold: float, first_query: int
) -> tuple[np.recarray, ...]:
    """Return a tile's query suffixes, and its indexed suffixes that share a signature with a query.

    Each has its full name's trigram count in ``whole``, and a 64-bit mask in ``bits`` where each of its trigrams
    sets one bit.
    """
    num_partitions = rows["width"].to_numpy()
    partition_id = rows["part"].to_numpy()
    batches = []
    for batch in _iter_suffixes(grams, threshold):
        row_idx, signature, _, _ = batch
        batches.append(
            batch.compress(
                signature % num_partitions[row_idx] == partition_id[row_idx], axis=1
            )
        )
    row_idx, signature, _, _ = tile_suffixes = np.concatenate(batches, axis=1)
    is_queried = pc.is_in(
        signature, pa.array(signature[row_idx >= first_query])
    ).to_numpy(zero_copy_only=False)
    row_idx, signature, start, rest_start = tile_suffixes.compress(is_queried, axis=1)

    codes = grams.values.to_numpy()
    offsets = grams.offsets.to_numpy()
    block = (
        rows["block_text"]
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()[row_idx]
    )
    length = offsets[row_idx + 1] - rest_start + 1
    bitmask = _hash_to_bitmask(codes[start])
    for suffix_idx, position in _expand_ranges(rest_start, length - 1):
        np.bitwise_or.at(bitmask, suffix_idx, _hash_to_bitmask(codes[position]))
    columns = [
        row_idx,
        signature ^ block,
        block,
        codes[start],
        rest_start,
        length,
        np.diff(offsets)[row_idx],
        bitmask,
    ]
    suffixes = np.rec.fromarrays(
        columns,
        names="owner,signature,block,head,resume,length,whole,bits",
        aligned=True,
    )
    num_indexed = np.searchsorted(row_idx, first_query)
    return suffixes[num_indexed:], suffixes[:num_indexed]


def _iter_suffixes(grams: pa.ListArray, threshold: float) -> Iterator[np.ndarray]:
    """Yield batches of suffixes long enough to reach the threshold: row, signature, head offset and remainder offset."""
    codes = grams.values.to_numpy()
    offsets = grams.offsets.to_numpy()
    sizes = np.diff(offsets)
    min_overlap = np.ceil(sizes * threshold).astype(np.int64)
    min_overlap -= (min_overlap - 1) / sizes >= threshold
    for row_idx, head in _expand_ranges(offsets[:-1], sizes - min_overlap + 1):
        size = sizes[row_idx]
        end = offsets[row_idx + 1]
        is_common = codes[head] < 0
        # Using the head itself as the second position gives a signature that matches on the first trigram alone.
        emit_head_only = ~is_common | (_LONG_NAME * threshold <= size)
        num_second_positions = np.where(
            is_common & (size <= _LONG_NAME), end - head - min_overlap[row_idx] + 1, 0
        )
        for suffix_idx, second_pos in _expand_ranges(
            head + 1 - emit_head_only, num_second_positions + emit_head_only
        ):
            start = head[suffix_idx]
            second_code = np.where(
                (start < second_pos) & (second_pos < end[suffix_idx]),
                codes.take(second_pos, mode="clip"),
                0,
            )
            yield np.stack(
                [
                    row_idx[suffix_idx],
                    _hash_codes(_hash_codes(codes[start]) ^ second_code),
                    start,
                    np.maximum(second_pos, start + 1),
                ]
            )


def _frequencies(names: DataFrame) -> pa.Table:
    """Return the ``count`` of each of the most frequent trigrams in ``names``, sorted by ``code``."""
    default_frequencies = pa.table({"code": [0], "count": [0]})

    @arrow_udf("array<bigint>")
    def trigram_codes(texts: pa.Array) -> pa.Array:
        return _encode_trigrams(texts.to_pylist(), default_frequencies)

    # Marking the UDF nondeterministic stops Catalyst from duplicating the call in filters on its result.
    codes = trigram_codes.asNondeterministic()("name")
    counts = names.select(explode(codes).alias("code")).groupBy("code").count()
    most_frequent = (
        counts.filter(col("count") > 1)
        .orderBy(desc("count"))
        .limit(_RANKED_TRIGRAMS)
        .toArrow()
    )
    return (
        most_frequent.sort_by("code") if most_frequent.num_rows else default_frequencies
    )


def _encode_trigrams(texts: list[str], frequencies: pa.Table) -> pa.Array:
    """Encode each text's distinct trigrams as integers of three packed code points, sorted by ascending frequency.

    The codes of common trigrams are bitwise inverted, which makes them negative.
    """
    code_points = np.frombuffer(
        "".join(f"  {text} " for text in texts).encode("utf-32-le"), np.uint32
    ).astype(np.int64)
    row_idx = np.repeat(np.arange(len(texts)), [len(text) + 3 for text in texts])
    in_same_text = row_idx[:-2] == row_idx[2:]
    trigrams = pa.array(
        (
            (code_points[:-2] << _CODE_POINT_BITS | code_points[1:-1])
            << _CODE_POINT_BITS
            | code_points[2:]
        )[in_same_text]
    )
    trigrams = trigrams.dictionary_encode()
    codes = trigrams.dictionary.to_numpy()

    known_codes = frequencies["code"].to_numpy()
    counts = frequencies["count"].to_numpy()
    by_code = np.argsort(codes)
    lookup_idx = np.searchsorted(known_codes, codes[by_code]).clip(
        max=len(known_codes) - 1
    )
    frequency = np.where(
        known_codes[lookup_idx] == codes[by_code], counts[lookup_idx], 0
    )
    order = by_code[np.argsort(frequency, kind="stable")]
    sorted_codes = np.where(
        np.sort(frequency) > _COMMON_COUNT, ~codes[order], codes[order]
    )
    ranks = _sorted_sets(
        row_idx[2:][in_same_text],
        np.argsort(order)[trigrams.indices.to_numpy()],
        len(texts),
    )
    return pa.ListArray.from_arrays(
        ranks.offsets, sorted_codes[ranks.values.to_numpy()]
    )


def _sorted_sets(row_idx: np.ndarray, values: np.ndarray, count: int) -> pa.ListArray:
    """Group 32-bit values into a sorted, deduplicated list for each of ``count`` rows."""
    pairs = np.sort(row_idx << 32 | values)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pa.ListArray.from_arrays(
        np.searchsorted(pairs, np.arange(count + 1) << 32), pairs & 0xFFFFFFFF
    )


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand integer ranges in batches, yielding each element's range index and value."""
    ends = np.cumsum(lengths)
    shifts, num_emitted = starts + lengths - ends, 0
    split_points = np.unique(
        np.searchsorted(ends, np.arange(_STEP, lengths.sum(), _STEP))
    )
    for batch in np.split(np.arange(len(lengths)), split_points):
        range_idx = np.repeat(batch, lengths[batch])
        yield range_idx, np.arange(num_emitted, num_emitted + len(range_idx)) + shifts[
            range_idx
        ]
        num_emitted += len(range_idx)


def _hash_to_bitmask(codes: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (_hash_codes(codes) & 63).astype(np.uint64)


def _hash_codes(codes: np.ndarray) -> np.ndarray:
    mixed = (codes ^ codes >> 31) * 0x2545F4914F6CDD1D
    return mixed ^ mixed >> 32
