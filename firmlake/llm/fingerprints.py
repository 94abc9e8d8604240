"""Weighted MinHash fingerprints via consistent weighted sampling (Ioffe, ICDM 2010), in built-in Spark expressions.

A text's terms are its lower-cased words, weighted by term frequency. Two signatures agree at a position with a
probability equal to the generalised Jaccard similarity of their texts: the sum over terms of the smaller weight,
divided by the sum of the larger.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    expr,
    get,
    lit,
    lower,
    lpad,
    posexplode_outer,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from firmlake.llm.tables import null_to_empty

NUM_SAMPLES = 64
# A text's minimum draw times its total weight is a standard exponential variable, which exceeds this threshold once
# in nine million samples. Draws guaranteed to exceed it are pruned to avoid computing their logarithms.
_PRUNING_THRESHOLD = 16.0
# One hash is split into a high-precision uniform for r and two low-precision uniforms for c.
_FINE_BITS, _COARSE_BITS = 28, 18


def compute_minhash_signatures(
    texts: DataFrame,
    keys: Sequence[str],
    text_column: str = "text",
    samples: int = NUM_SAMPLES,
) -> DataFrame:
    """Compute a ``signature`` of ``samples`` integers for each value of ``keys``, which should identify a text.

    Terms are counted within each row and every sample is a min aggregate, so only the signatures are shuffled.
    Duplicate rows collapse into one, and null is treated as a regular key. Texts that are null or have no words get
    an all-zero signature.
    """
    words = array_remove(split(lower(null_to_empty(text_column)), r"\s+"), "")
    key_aliases = [f"key_{position}" for position in range(len(keys))]
    hashed = texts.select(
        *keys, sort_array(transform(words, lambda word: xxhash64(word)))
    ).toDF(*key_aliases, "terms")

    terms = col("terms")
    total_weight = size("terms")
    ends = col("ends")
    run_ends = F.filter(
        sequence(lit(0), total_weight),
        lambda i: ~get(terms, i - 1).eqNullSafe(get(terms, i)),
    )
    runs = hashed.withColumn("ends", run_ends).select(
        "*", posexplode_outer(ends).alias("run", "start")
    )
    weight = get(ends, col("run") + 1) - col("start")
    limit = try_divide(
        lit(_PRUNING_THRESHOLD * 2 ** (_FINE_BITS + _COARSE_BITS)), total_weight
    )
    weighted = runs.select(
        *key_aliases,
        coalesce(get(terms, col("start")), lit(0)).alias("term"),
        coalesce(weight, lit(0.0)).alias("weight"),
        coalesce(limit, lit(0.0)).alias("limit"),
    )
    min_draws = expr(
        f"array({', '.join(f'min({_weighted_draw_sql(sample)})' for sample in range(samples))})"
    )
    return (
        weighted.groupBy(*key_aliases)
        .agg(transform(min_draws, _hash_draw))
        .toDF(*keys, "signature")
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the similarity of two texts as the fraction of positions at which their signatures match."""
    return size(array_remove(zip_with(left, right, lambda a, b: a == b), False)) / size(
        left
    )


def signature_to_hex(signature: Column) -> Column:
    """Encode a signature as a string with eight lower-case hex digits per sample."""
    return lower(
        array_join(transform(signature, lambda sample: lpad(F.hex(sample), 8, "0")), "")
    )


def _hash_draw(draw: Column) -> Column:
    """Hash a draw. It depends only on its term and level, so the hash identifies that pair."""
    return when(draw.isNull(), 0).otherwise(
        shiftrightunsigned(xxhash64(draw), 33).cast("int")
    )


def _weighted_draw_sql(sample: int) -> str:
    """Build the SQL expression for a term's weighted draw, which is null if the draw is pruned.

    With r and c from Gamma(2, 1) and a uniform offset, all determined by term and sample, the level is
    floor(ln(weight) / r + offset) and the draw is c / exp(r * (level - offset + 1)).

    Two uniforms give r = -ln(u1 * u2). The ratio -ln(u1) / r is uniform and independent of r, so it serves
    as the offset. The draw is then c * u2 * exp(-r) ** level, and the level is 0 if u2 * weight < 1, as for every
    word that occurs once. At higher levels exp(-r) ** level is at least u1 / weight. Two more uniforms give
    c = -ln((1 - x) * (1 - y)), which is at least x + y, so a draw can be pruned without computing a logarithm.
    """
    bits = f"xxhash64(term ^ {sample})"
    fine = f"({bits} & {2**_FINE_BITS - 1})"
    x = f"shiftrightunsigned({bits}, {64 - _COARSE_BITS})"
    y = f"(shiftright({bits}, {_FINE_BITS}) & {2**_COARSE_BITS - 1})"
    u2 = _uniform_sql(fine, _FINE_BITS)
    u1 = _uniform_sql(
        f"shiftrightunsigned(xxhash64({bits}), {64 - _FINE_BITS})", _FINE_BITS
    )
    is_level_zero = f"{u2} * weight < 1"
    exp_minus_r = f"{u1} * {u2}"
    lower_bound = f"({x} + {y}) * {fine} * if({is_level_zero}, weight, {u1})"
    c = f"-ln((1 - {_uniform_sql(x, _COARSE_BITS)}) * (1 - {_uniform_sql(y, _COARSE_BITS)}))"
    level_decay = f"if({is_level_zero}, 1D, pow({exp_minus_r}, floor(log({exp_minus_r}, {u1} / weight))))"
    return f"if({lower_bound} < `limit` * weight, {c} * {u2} * {level_decay}, NULL)"


def _uniform_sql(int_expr: str, num_bits: int) -> str:
    """Build the SQL expression that maps a ``num_bits``-bit integer to the open interval (0, 1)."""
    return f"(({int_expr} + 0.5D) * {2.0**-num_bits}D)"
