"""Deduplicate the company master using deterministic matching rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, unix_micros, when

from firmlake.functions.names import build_name_key
from firmlake.functions.text import empty_to_null
from firmlake.operators.skew import lookup_join, salted_join
from firmlake.sources.files import materialized


def find_merges(companies: DataFrame) -> DataFrame:
    """Map each duplicate ``company_id`` to its final ``survivor_id``.

    Records are merged first by corporate number, then by prefecture and name unless several in the group have a
    number. Survivorship prefers the record with a corporate number, then the latest update, then the lowest id.
    """
    number = empty_to_null(col("corporate_number"))
    keyed = materialized(
        companies.select(
            "company_id",
            number.alias("number"),
            empty_to_null(col("prefecture_code")).alias("prefecture"),
            build_name_key(col("company_name")).alias("name"),
            struct(number.isNull(), -unix_micros("updated_at"), "company_id").alias(
                "precedence"
            ),
        )
    )
    number_merges = _find_merges_by_key(keyed, ["number"], any_numbers=True)
    # A record with a corporate number always survives the name pass, so merges never chain across the two passes.
    remaining = materialized(keyed.join(number_merges, "company_id", "left_anti"))
    return number_merges.union(
        _find_merges_by_key(remaining, ["prefecture", "name"], any_numbers=False)
    )


def remap_to_survivors(
    df: DataFrame, merges: DataFrame, salt_cols: Sequence[str]
) -> DataFrame:
    """Replace each merged ``company_id`` with its ``survivor_id``, leaving other ids unchanged."""
    joined = lookup_join(df, merges, ["company_id"], salt_cols)
    return joined.withColumn(
        "company_id", coalesce("survivor_id", "company_id")
    ).select(*df.columns)


def _find_merges_by_key(
    companies: DataFrame, keys: list[str], any_numbers: bool
) -> DataFrame:
    candidates = companies.dropna(subset=keys)
    can_merge = (count("*") > 1) & ((count("number") <= 1) | any_numbers)
    survivors = (
        candidates.groupBy(*keys)
        .agg(when(can_merge, F.min("precedence")["company_id"]).alias("survivor_id"))
        .dropna()
    )
    merges = salted_join(candidates, survivors, keys, ["company_id"], "inner").select(
        "company_id", "survivor_id"
    )
    return materialized(merges.filter(col("company_id") != col("survivor_id")))
