"""Pipelines that apply the corpus operators to a directory of tables using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    isnull,
    length,
    lit,
    log,
    lower,
    lpad,
    octet_length,
    sha2,
    sort_array,
    struct,
    to_variant_object,
    transform,
    xxhash64,
)

from firmlake.llm import chat, pii, segmentation
from firmlake.llm.language_model import train_language_model
from firmlake.llm.lattice import Vocabulary
from firmlake.llm.neighbours import find_nearest_neighbours
from firmlake.llm.packing import pack_sequences
from firmlake.llm.pii_patterns import PII_KINDS
from firmlake.llm.sharding import assign_shards
from firmlake.llm.simhash import find_near_duplicate_groups
from firmlake.llm.tables import (
    in_fold,
    null_to_empty,
    read_corpus_table,
    get_tokenizer_path,
)
from firmlake.llm.tokens import tokenize_and_chunk
from firmlake.llm.toxicity import ToxicityModel, train_toxicity_model
from firmlake.operators.skew import repartition_if_small

TOXICITY_THRESHOLD = 0.5
NUM_SHARDS = 24
# Storage size of a record, excluding its text.
RECORD_OVERHEAD_BYTES = 8
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
# The fold held out of each model's training data, as (fold index, number of folds).
LANGUAGE_MODEL_HOLD_OUT = (2, 7)
TOXICITY_HOLD_OUT = (0, 5)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``, then parse the output for a round-trip audit.

    Returns one row per conversation with the turn count, the SHA-256 of the turns (role, newline, text, newline), the
    code point count and SHA-256 of the text in the loss spans, and the formatted length. Hashing is sequential, so the
    parts of each conversation are concatenated first.
    """
    records = chat.with_turns(conversations, to_variant_object(struct("role", "text")))
    parts = chat.format_conversations(records, "turn").withColumn(
        "turns", chat.parse_turns(col("text"))
    )
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    parsed_part = struct(
        isnull("part").alias("last"),
        "part",
        array_join(lines, "").alias("turns"),
        chat.extract_loss_span_text(col("text"), col("loss_spans")).alias("trained"),
    )
    aggregated = parts.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sum(length("text")).alias("formatted_chars"),
        sort_array(collect_list(parsed_part)).alias("parts"),
    )
    loss_text = array_join("parts.trained", "")
    return aggregated.select(
        "conv_id",
        "n_turns",
        sha2(array_join("parts.turns", ""), 256).alias("turns_sha256"),
        length(loss_text).cast("bigint").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 6/7 of the corpus and a unigram baseline."""
    docs = read_corpus_table(spark, tables, "documents")
    held_out = in_fold(*LANGUAGE_MODEL_HOLD_OUT)
    model = train_language_model(docs.filter(~held_out))
    count_cols = [
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
    ]
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), *count_cols, "base_score", "score"
    )


def toxicity_model(docs: DataFrame, tables: str) -> ToxicityModel:
    """Train a toxicity model on ``docs``, excluding the labels of the 20% held-out fold."""
    labels = read_corpus_table(docs.sparkSession, tables, "labels")
    return train_toxicity_model(docs, labels.filter(~in_fold(*TOXICITY_HOLD_OUT)))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label, based only on its text."""
    docs = read_corpus_table(spark, tables, "documents")
    score = toxicity_model(docs, tables).score("text").alias("score")
    scored = repartition_if_small(docs, docs).select(
        "doc_id", in_fold(*TOXICITY_HOLD_OUT).alias("held_out"), score
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def personal_data_report(spark: SparkSession, tables: str) -> DataFrame:
    """Return counts and a digest of each document's regex matches, plus all its PII spans as ``kind:start:end``."""

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    docs = read_corpus_table(spark, tables, "documents")
    spans = pii.detect_pii_spans("text", pii.train_tagger(docs)).alias("all")
    detections = repartition_if_small(docs, docs).select("doc_id", spans)
    detections = detections.withColumn(
        "base", F.filter("all", lambda span: ~span.learned)
    )
    count_cols = {
        f"n_{kind}": F.size("base") - F.size(array_remove("base.kind", kind))
        for kind in PII_KINDS
    }
    return detections.select(
        "doc_id",
        *(count.cast("bigint").alias(name) for name, count in count_cols.items()),
        sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("all").alias("spans"),
    )


def document_shards(
    spark: SparkSession, tables: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Assign each document a shard and slot, balancing by bytes and clustering by language, source and length."""
    docs = read_corpus_table(spark, tables, "documents")
    text = null_to_empty("text")
    size = octet_length(text).cast("bigint") + RECORD_OVERHEAD_BYTES
    derived_cols = {
        "size": size,
        "text_crc32": crc32(text),
        "content": xxhash64(text),
        "log_size": log(size),
    }
    metadata = docs.select(
        "doc_id",
        "lang",
        "source",
        *(value.alias(name) for name, value in derived_cols.items()),
    )
    assigned = assign_shards(
        metadata, "size", ["lang", "source", "log_size"], "content", shards
    )
    # Changing the shard count requires a full rebalance, so a document's shard after resizing is unknown.
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def packing_manifest(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Return each document chunk's position in the packed sequences, with a checksum in place of its token ids."""
    chunks = tokenize_and_chunk(
        docs,
        get_tokenizer_path(WORD_TOKENIZER, tokenizers),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    return pack_sequences(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_sequences(
    spark: SparkSession, tables: str, tokenizers: str | None = None
) -> DataFrame:
    """Return the ``packing_manifest`` for all documents."""
    return packing_manifest(read_corpus_table(spark, tables, "documents"), tokenizers)


def piece_segmentations(
    spark: SparkSession, tables: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's n-best SentencePiece segmentations, with a round-trip decoding check."""
    vocabulary = Vocabulary.load(get_tokenizer_path(PIECE_TOKENIZER, tokenizers))
    encoded = segmentation.encode(
        read_corpus_table(spark, tables, "documents"), vocabulary, verify=True
    )
    return encoded.withColumn("n_pieces", F.size("ids").cast("bigint"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, tables, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def embedding_neighbours(
    spark: SparkSession, tables: str, query_every: int = 100
) -> DataFrame:
    """Return the ten nearest neighbours of each embedding whose id is a multiple of ``query_every``.

    Self-matches are excluded.
    """
    vectors = read_corpus_table(spark, tables, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % query_every == 0)
    )
