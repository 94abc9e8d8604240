"""Build training sequences from raw documents: toxicity filtering, near-deduplication, PII redaction and packing.

Every stage takes a SparkSession, the output of the previous stage, and the input tables directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from firmlake.llm.pii import redact_pii, train_tagger
from firmlake.llm.plans import TOXICITY_THRESHOLD, packing_manifest, toxicity_model
from firmlake.llm.simhash import without_near_duplicates
from firmlake.llm.tables import read_corpus_table
from firmlake.operators.skew import repartition_if_small
from firmlake.sources.files import materialized


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold. Null and empty texts are scored like any other."""
    return repartition_if_small(docs, docs).filter(
        toxicity_model(docs, sf_dir).score("text") < TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Texts without words form one cluster."""
    return without_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders in every document and recompute ``n_chars``. Null text stays null."""
    redacted_df = repartition_if_small(docs, docs).withColumn(
        "text", redact_pii("text", train_tagger(docs))
    )
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its position in a sequence. Null or empty text yields only the end token."""
    return packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir))
    return docs
