"""Generate embeddings of activity titles for similarity search."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from firmlake.frames import exclude_existing_keys
from firmlake.functions.language import passes_language_check
from firmlake.functions.text import normalize_nfkc

# Maps a text column to a vector column, e.g. a model wrapped in a pandas UDF or ``predict_batch_udf``.
Encoder = Callable[[Column], Column]

DIMENSIONS = 64

# 2**64 divided by the golden ratio, the usual multiplier for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hashed_characters(text: Column, dimensions: int = DIMENSIONS) -> Column:
    """Encode text as unit vectors by feature hashing character unigrams and bigrams. No model is required.

    Japanese has no spaces between words, so character n-grams are the usual substitute for word tokens.
    """

    @arrow_udf("array<float>")
    def encode(texts: pa.Array) -> pa.Array:
        dict_encoded = texts.dictionary_encode()
        vectors = _hash_vectors(dict_encoded.dictionary.to_pylist(), dimensions)
        unique_embeddings = pa.FixedSizeListArray.from_arrays(
            pa.array(vectors.ravel()), dimensions
        )
        return unique_embeddings.take(dict_encoded.indices).cast(pa.list_(pa.float32()))

    return encode(text)


def embed_titles(
    activities: DataFrame,
    encoder: Encoder = hashed_characters,
    skip: DataFrame | None = None,
) -> DataFrame:
    """Compute an ``embedding`` of each distinct activity's NFKC-normalized title.

    Titles that fail the language check and activities listed in ``skip`` are filtered out before encoding.
    """
    id_cols = ["activity_id", "company_id", "activity_type"]
    titles = (
        activities.select(*id_cols, "title")
        .where(passes_language_check(col("title")))
        .distinct()
    )
    if skip is not None:
        titles = exclude_existing_keys(titles, skip, ["activity_id"])
    normalized = titles.withColumn("title", normalize_nfkc(col("title")))
    return normalized.select(
        *id_cols, encoder(col("title")).cast("array<float>").alias("embedding")
    )


def _hash_vectors(texts: list[str], dimensions: int) -> np.ndarray:
    """Build unit vectors by adding 1 or -1 to each n-gram's hash bucket. The count is odd, so they never all cancel."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    rows = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    same_text = rows[:-1] == rows[1:]
    bigrams = ((code_points[:-1] + 1) << 21 | code_points[1:])[same_text]
    hashes = np.concatenate([code_points, bigrams]) * _HASH_MULTIPLIER
    hashes = (hashes ^ hashes >> 32) * _HASH_MULTIPLIER
    buckets = (
        np.concatenate([rows, rows[1:][same_text]]) * dimensions
        + (hashes >> 32).astype(np.int64) % dimensions
    )
    sums = np.bincount(
        buckets, np.where(hashes >> 63, -1.0, 1.0), len(texts) * dimensions
    ).reshape(-1, dimensions)
    return (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)).astype(
        np.float32
    )
