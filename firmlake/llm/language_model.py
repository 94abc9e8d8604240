"""Language-model scoring with a hashed maximum-entropy model, trained on the cluster.

Texts are split on ASCII whitespace with A-Z lowercased, and an end token is appended to each. The model predicts
symbols: the most frequent tokens each have a dedicated symbol, and all others are hashed to shared symbols by suffix.
Within a shared symbol, a token's probability is proportional to its exact corpus count with add-one smoothing, so the
vocabulary is unbounded and an unseen word is less likely than any seen word.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
)

from firmlake.llm.batches import (
    Words,
    to_list_array,
    concat_ranges,
    chunk_texts,
    get_utf8_buffers,
)
from firmlake.llm.maxent import MaxEnt
from firmlake.operators.skew import repartition_if_small
from firmlake.sources.files import materialized

# Words never contain a space, so this cannot collide with one.
END_TOKEN = " "
_ENDING_BYTES = 3
# Together with ``head_tokens``, this bounds the bytes collected to the driver and sent to every task.
_LONGEST_HEAD_TOKEN = 64
_COUNTING_BYTES = 16 * 2**20
_MODELLING_BYTES = 8 * 2**20
_BLOCK_ROWS = 256
_MERGE_FAN_IN = 256
_UPDATES = "task bigint, block int, uses binary, change binary"
_PARTIAL_SCORES = "n_tokens bigint, n_known bigint, log_counts double, score double, uncounted array<string>"


@dataclass(frozen=True)
class ModelSettings:
    """Model size and training settings. The model size is independent of the corpus.

    There are ``classes`` squared symbols. ``rows_per_feature`` should be prime. Counts for the ``head_tokens`` most
    frequent tokens are sent to every task; the rest are looked up with a join. Training runs for one epoch, split into
    ``steps`` rounds, and the tasks' updates are merged after each round.
    """

    classes: int = 32
    rows_per_feature: int = 33_851
    head_tokens: int = 2**18
    steps: int = 3


@dataclass(frozen=True)
class SymbolTable:
    """Maps tokens to symbols.

    ``head`` lists frequent tokens in descending order of ``head_counts``. The first ``own`` tokens use their index as
    their slot, and all others are assigned a slot by suffix hash. ``by_slot`` maps slots to symbols. ``masses`` holds
    the sum of add-one smoothed token counts for each symbol; shared symbols get one extra count for the unknown word.
    """

    head: pa.Array
    head_counts: np.ndarray
    own: int
    by_slot: np.ndarray
    masses: np.ndarray

    def of(self, tokens: pa.Array) -> np.ndarray:
        """Return the symbol ID of each token."""
        head_indices = (
            pc.index_in(tokens, self.head[: self.own]).fill_null(-1).to_numpy()
        )
        shared_slots = self.own + _hash_suffixes(tokens) % (
            len(self.by_slot) - self.own
        )
        return self.by_slot[np.where(head_indices >= 0, head_indices, shared_slots)]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model with its corpus token counts (``token``, ``count``) and their totals."""

    network: MaxEnt
    symbols: SymbolTable
    counts: DataFrame
    train_tokens: int
    distinct_tokens: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``base_score`` and ``score`` for each row.

        Both scores are log10 probabilities of the whole text: ``score`` under the model, and ``base_score`` under a
        unigram baseline with add-one smoothing. A null or empty text is scored as just the end token.
        """
        network, symbol_table = self.network, self.symbols

        def score_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, tokens in _tokenize_batches(batches, _MODELLING_BYTES):
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        **_compute_partial_scores(tokens, network, symbol_table),
                    }
                )

        texts = repartition_if_small(docs.select("doc_id", "text"), docs)
        partial_scores = texts.mapInArrow(
            score_texts, f"{docs.select('doc_id').schema.toDDL()}, {_PARTIAL_SCORES}"
        )
        partial_scores = materialized(
            partial_scores.withColumn("serial", monotonically_increasing_id())
        )

        # Frequent tokens are already scored, so the join only involves rare keys.
        rare_df = partial_scores.select(
            "serial", explode("uncounted").alias("token")
        ).join(self.counts, "token")
        rare_df = rare_df.groupBy("serial").agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("count") + 1)).alias("rare_log_counts"),
        )
        log_counts = col("log_counts") + coalesce("rare_log_counts", lit(0.0))
        log_normalizer = col("n_tokens") * math.log10(
            self.train_tokens + self.distinct_tokens + 1
        )
        return partial_scores.join(rare_df, "serial", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_known") + coalesce("rare_known", lit(0))).alias("n_known"),
            (log_counts - log_normalizer).alias("base_score"),
            (log_counts + col("score")).alias("score"),
        )


def train_language_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Count tokens and train a model on the ``text`` column. Empty input gives a uniform distribution over symbols."""
    texts = repartition_if_small(docs.select("text"), docs)
    counts = texts.mapInArrow(
        _count_tokens, "token string, ending bigint, count bigint"
    )
    counts = materialized(
        counts.groupBy("token").agg(
            F.min("ending").alias("ending"), F.sum("count").alias("count")
        )
    )
    total_tokens, distinct_tokens = counts.agg(F.sum("count"), count("*")).first()
    symbol_table = _build_symbol_table(counts, settings)

    network = MaxEnt.unigram(
        symbol_table.masses.reshape(settings.classes, -1), settings.rows_per_feature
    )
    num_tasks = math.ceil(max(1, texts.rdd.getNumPartitions()) / settings.steps)
    uses = np.zeros(len(network.weights), np.float32)
    for step in range(settings.steps):
        step_texts = texts.filter(
            pmod(xxhash64("text"), lit(settings.steps)) == step
        ).coalesce(num_tasks)
        delta, new_uses = _compute_merged_update(
            step_texts, num_tasks, network, symbol_table, uses
        )
        network = replace(network, weights=network.weights + delta)
        uses = uses + new_uses / num_tasks
    return LanguageModel(
        network,
        symbol_table,
        counts.select("token", "count"),
        total_tokens or 0,
        distinct_tokens,
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Split batches into chunks by text size and yield each chunk with its tokens."""
    for rows in (
        batch[chunk]
        for batch in batches
        for chunk in chunk_texts(batch["text"], chunk_bytes)
    ):
        words = Words.split(pc.ascii_lower(rows["text"].cast(pa.string())))
        codes = np.insert(words.codes, words.offsets[1:], len(words.distinct))
        distinct_tokens = pa.concat_arrays([words.distinct, pa.array([END_TOKEN])])
        # Splitting allocates several times the text size, which Arrow would otherwise retain for the worker's lifetime.
        pa.default_memory_pool().release_unused()
        yield rows, Words(
            distinct_tokens, codes, words.offsets + np.arange(len(words.offsets))
        )


def _token_positions(tokens: Words) -> np.ndarray:
    return concat_ranges(np.zeros_like(tokens.sizes), tokens.sizes)


def _hash_suffixes(tokens: pa.Array) -> np.ndarray:
    """Return a non-negative hash of the last ``_ENDING_BYTES`` bytes of each token."""
    data, offsets = get_utf8_buffers(tokens)
    padded = np.append(data, np.uint8(0))
    keys = np.zeros(len(tokens), np.int64)
    for i in range(1, _ENDING_BYTES + 1):
        keys = keys << 8 | padded[np.where(np.diff(offsets) >= i, offsets[1:] - i, -1)]
    return keys * 2_654_435_761 >> 20


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, tokens in _tokenize_batches(batches, _COUNTING_BYTES):
        counts = np.bincount(tokens.codes, minlength=len(tokens.distinct))
        batch = pa.record_batch(
            {
                "token": tokens.distinct,
                "ending": _hash_suffixes(tokens.distinct),
                "count": counts,
            }
        )
        yield batch.filter(counts > 0)


def _build_symbol_table(counts: DataFrame, settings: ModelSettings) -> SymbolTable:
    """Dedicate up to half of the symbols to the most frequent tokens, and group symbols into classes by frequency."""
    size = settings.classes**2
    count_col = col("count")
    head = _get_most_frequent_tokens(counts, settings.head_tokens)
    tokens = head["token"].combine_chunks().cast(pa.string())
    head_counts = head["count"].to_numpy()
    num_top = min(len(tokens), size // 2)

    masses = np.ones(size)
    masses[:num_top] += head_counts[:num_top]
    top_tokens = broadcast(
        counts.sparkSession.createDataFrame(pa.table({"token": tokens[:num_top]}))
    )
    shared_slots = counts.join(top_tokens, "token", "left_anti").groupBy(
        num_top + col("ending") % (size - num_top)
    )
    for slot, mass in shared_slots.agg(F.sum(count_col + 1)).collect():
        masses[slot] += mass
    order = np.argsort(-masses, kind="stable")
    return SymbolTable(
        tokens, head_counts, num_top, np.argsort(order).astype(np.int32), masses[order]
    )


def _get_most_frequent_tokens(counts: DataFrame, limit: int) -> pa.Table:
    """Return at most ``limit`` of the most frequent short tokens, sorted by descending count.

    The cutoff comes from a histogram with a few hundred log-scale bins, which avoids merging every partition's top-k
    results in a single task.
    """
    counts = counts.filter(octet_length("token") <= _LONGEST_HEAD_TOKEN)
    count_bin = floor(log2("count") * 8)
    min_bin, running_total = math.inf, 0
    for bin_id, bin_size in sorted(
        counts.groupBy(count_bin).count().collect(), reverse=True
    ):
        running_total += bin_size
        min_bin = bin_id if running_total <= limit else min_bin
    head = counts.filter(count_bin >= min_bin).select("token", "count").toArrow()
    return head.sort_by([("count", "descending"), ("token", "ascending")])


def _compute_merged_update(
    texts: DataFrame,
    num_tasks: int,
    network: MaxEnt,
    symbol_table: SymbolTable,
    prev_uses: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run one training round and return the weight delta and the usage count of each weight row.

    Every task runs gradient descent on its partition from the same initial weights, and each row's deltas are averaged,
    weighted by usage count (McDonald, Hall and Mann, NAACL 2010). Blocks of rows are merged by tree aggregation, so
    the driver collects only one model-sized update.
    """

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = replace(network, weights=network.weights.copy())
        uses = prev_uses.astype(float)
        task = None
        for rows, tokens in _tokenize_batches(batches, _MODELLING_BYTES):
            replica.learn(
                symbol_table.of(tokens.distinct)[tokens.codes],
                _token_positions(tokens),
                uses,
            )
            task = rows["task"][0].as_py()
        for start in range(0, len(uses) if task is not None else 0, _BLOCK_ROWS):
            block = slice(start, start + _BLOCK_ROWS)
            yield _pack_update(
                task,
                start,
                uses[block] - prev_uses[block],
                replica.weights[block] - network.weights[block],
            )

    def merge_updates(updates: pa.Table) -> pa.Table:
        uses, deltas = _unpack_updates(updates)
        mean = np.einsum("tr,trw->rw", uses / np.maximum(uses.sum(axis=0), 1), deltas)
        return pa.table(
            _pack_update(
                updates["task"][0].as_py(),
                updates["block"][0].as_py(),
                uses.sum(axis=0),
                mean,
            )
        )

    updates_df = texts.withColumn("task", spark_partition_id()).mapInArrow(
        train_partition, _UPDATES
    )
    for _ in range(math.ceil(math.log(num_tasks + 1, _MERGE_FAN_IN))):
        rekeyed_df = updates_df.withColumn("task", floor(col("task") / _MERGE_FAN_IN))
        updates_df = rekeyed_df.groupBy("task", "block").applyInArrow(
            merge_updates, _UPDATES
        )

    merged = updates_df.toArrow()
    delta = np.zeros_like(network.weights)
    uses = np.zeros_like(prev_uses)
    for i, start in enumerate(merged["block"].to_pylist()):
        block = slice(start, start + _BLOCK_ROWS)
        (uses[block],), (delta[block],) = _unpack_updates(merged.slice(i, 1))
    return delta, uses


def _pack_update(
    task: int, block: int, uses: np.ndarray, change: np.ndarray
) -> pa.RecordBatch:
    packed = {
        "uses": [uses.astype(np.float32).tobytes()],
        "change": [change.astype(np.float16).tobytes()],
    }
    return pa.record_batch(
        {"task": [task], "block": pa.array([block], pa.int32()), **packed}
    )


def _unpack_updates(updates: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    uses = np.frombuffer(b"".join(updates["uses"].to_pylist()), np.float32).reshape(
        updates.num_rows, -1
    )
    deltas = np.frombuffer(b"".join(updates["change"].to_pylist()), np.float16).reshape(
        *uses.shape, -1
    )
    return uses, deltas.astype(np.float32)


def _compute_partial_scores(
    tokens: Words, network: MaxEnt, symbol_table: SymbolTable
) -> dict:
    """Return each text's score excluding log counts, its head tokens' log counts, and the tokens left to look up."""
    symbol_ids = symbol_table.of(tokens.distinct)[tokens.codes]
    codes = tokens.codes
    starts = tokens.offsets[:-1]
    head_indices = (
        pc.index_in(tokens.distinct, symbol_table.head).fill_null(-1).to_numpy()
    )
    counts = np.append(symbol_table.head_counts, 0)[head_indices]
    scores = (
        network.log10_probabilities(symbol_ids, _token_positions(tokens))
        - np.log10(symbol_table.masses)[symbol_ids]
    )
    in_head = (counts > 0)[codes]
    num_known = np.add.reduceat(in_head, starts, dtype=np.int64)
    return {
        "n_tokens": tokens.sizes.astype(np.int64),
        "n_known": num_known,
        "log_counts": np.add.reduceat(np.log10(counts + 1)[codes], starts),
        "score": np.add.reduceat(scores, starts),
        "uncounted": to_list_array(
            tokens.sizes - num_known, tokens.distinct.take(codes[~in_head])
        ),
    }
