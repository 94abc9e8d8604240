"""Entity resolution: decide which company records describe the same company."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    greatest,
    least,
    max_by,
    min_by,
    size,
    struct,
    when,
)

from firmlake.functions.names import (
    CORPORATE_NUMBER_PATTERN,
    match_key,
    build_name_key,
    normalized_name,
    number_key,
)
from firmlake.functions.text import is_non_empty, strip
from firmlake.functions.times import MICROS_PER_HOUR, truncate_to_period
from firmlake.operators.graph import connected_components
from firmlake.operators.ordering import top_per_key, with_row_number, with_lag
from firmlake.operators.similarity import NameIndex
from firmlake.operators.skew import salted_join
from firmlake.sources.files import checkpoint_dataframe, materialized

DUPLICATE_SIMILARITY = 0.6
ENTITY_KEY_TYPE = "struct<number:string,name:string,prefecture:string>"


def entity_key(name: Column | None = None) -> Column:
    """Build a record's entity key: its corporate number, or its name and prefecture if the number is null.

    ``name`` defaults to the match key. A single struct lets both kinds of key share one shuffle without
    colliding, and makes comparisons null-safe.
    """
    name = match_key(col("company_name")) if name is None else name
    number_is_null = col("corporate_number").isNull()
    return struct(
        col("corporate_number").alias("number"),
        when(number_is_null, name).alias("name"),
        when(number_is_null, col("prefecture_code")).alias("prefecture"),
    )


def recency_key() -> Column:
    """Build a sort key that orders records from oldest to latest: by ``updated_at`` (nulls first), then by id."""
    return struct("updated_at", "record_id")


def resolve_entities(records: DataFrame) -> DataFrame:
    """Return the latest record for each entity, with all of its columns."""
    return top_per_key(records, [entity_key()], [desc("updated_at"), desc("record_id")])


def trace_lineage(records: DataFrame) -> DataFrame:
    """Map each record to its surviving record, with the kind of key they matched on and the group size."""
    members = checkpoint_dataframe(
        records.select(
            "record_id", "updated_at", entity_key().alias("entity")
        ).distinct()
    )
    groups = members.groupBy("entity").agg(
        F.max(recency_key())["record_id"].alias("survivor_id"),
        count("*").alias("group_size"),
    )
    matched_on = when(col("entity.number").isNull(), "name").otherwise("number")
    lineage = salted_join(members, groups, ["entity"], ["record_id"])
    return lineage.select(
        "record_id", "survivor_id", matched_on.alias("matched_on"), "group_size"
    )


def summarize_name_variants(records: DataFrame) -> DataFrame:
    """Count the records, spellings and match keys per normalised name, and find its most frequent spelling."""
    name = col("company_name")
    spelling_counts = records.select("record_id", name).distinct().groupBy(name).count()
    return (
        spelling_counts.withColumns(
            {"normalized_name": normalized_name(name), "match_key": match_key(name)}
        )
        .filter(is_non_empty(col("normalized_name")))
        .groupBy("normalized_name")
        .agg(
            F.sum("count").alias("records"),
            count("*").alias("spellings"),
            count_distinct("match_key").alias("match_keys"),
            min_by(name, struct(-col("count"), name)).alias("usual_spelling"),
        )
    )


def build_change_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of name, address and headcount for each corporate number."""
    key_columns = ["corporate_number"]
    eligible = records.filter(
        col("updated_at").isNotNull()
        & col("corporate_number").rlike(CORPORATE_NUMBER_PATTERN)
    )
    tracked_attributes = struct(
        normalized_name(col("company_name")).alias("company_name"),
        strip(col("address")).alias("address"),
        "employee_count",
    )
    snapshots = top_per_key(
        eligible, [*key_columns, "updated_at"], [desc("record_id")]
    ).select(
        *key_columns,
        "record_id",
        tracked_attributes.alias("facts"),
        col("updated_at").alias("valid_from"),
        truncate_to_period(col("updated_at"), MICROS_PER_HOUR).alias("hour"),
    )
    with_previous = with_lag(
        snapshots, key_columns, ["valid_from"], "hour", "facts", "before"
    )
    versions = with_previous.filter(~col("facts").eqNullSafe(col("before"))).drop(
        "before"
    )
    versions = with_row_number(versions, key_columns, ["valid_from"], "hour", "version")
    versions = with_lag(
        versions, key_columns, [desc("valid_from")], "hour", "valid_from", "valid_to"
    )
    return versions.select(
        *key_columns,
        col("version").cast("int"),
        "record_id",
        "facts.*",
        "valid_from",
        "valid_to",
    )


def link_records(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Assign each distinct record a ``cluster`` shared by all transitively linked records.

    Records are linked by a corporate number, or by a name within a prefecture. Connected components runs only
    on numbers that share a name, a small fraction of the data; the rest is resolved by aggregation. The
    result has ``record_id``, ``updated_at``, the cleaned ``number`` and the columns in ``keep``.
    """
    keyed = records.withColumns(
        {
            "number": number_key(col("corporate_number")),
            "name": build_name_key(col("company_name")),
        }
    )
    has_name_and_prefecture = col("name").isNotNull() & is_non_empty(
        col("prefecture_code")
    )
    name_prefecture_key = when(
        has_name_and_prefecture, struct("name", "prefecture_code")
    ).alias("name")
    keyed = materialized(
        keyed.select(
            "record_id", "updated_at", "number", name_prefecture_key, *keep
        ).distinct()
    )

    name_number_pairs = keyed.select("name", "number").dropna().distinct()
    canonical_numbers = name_number_pairs.groupBy("name").agg(
        F.min("number").alias("owner")
    )
    edges = salted_join(name_number_pairs, canonical_numbers, ["name"], ["number"])
    components = connected_components(
        edges.withColumnsRenamed({"number": "source", "owner": "target"})
    )

    with_node = salted_join(
        keyed, canonical_numbers, ["name"], ["record_id"]
    ).withColumn("node", coalesce("number", "owner"))
    with_component = salted_join(
        materialized(with_node), components, ["node"], ["record_id"]
    )
    node_is_null = col("node").isNull()
    cluster = struct(
        coalesce("component", "node").alias("number"),
        when(node_is_null, col("name")).alias("name"),
        when(node_is_null & col("name").isNull(), col("record_id")).alias("record"),
    )
    return materialized(
        with_component.select(
            "record_id", "updated_at", "number", cluster.alias("cluster"), *keep
        )
    )


def cluster_entities(records: DataFrame) -> DataFrame:
    """Return each record's cluster id, with the cluster's size, survivor and count of distinct corporate numbers."""
    members = link_records(records)
    clusters = members.groupBy("cluster").agg(
        F.min("record_id").alias("cluster_id"),
        count("*").alias("cluster_size"),
        F.max(recency_key())["record_id"].alias("survivor_id"),
        count_distinct("number").alias("number_count"),
    )
    return salted_join(
        members.select("record_id", "cluster"), clusters, ["cluster"], ["record_id"]
    ).drop("cluster")


def merge_entities(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Build one golden record per cluster from the latest non-empty value of each field.

    Unlike keeping only the survivor, this retains an address or headcount that the latest record lacks.
    """

    def latest_non_empty(field: str) -> Column:
        return max_by(
            field, when(is_non_empty(col(field).cast("string")), recency_key())
        )

    merged = (
        link_records(records, keep=fields)
        .groupBy("cluster")
        .agg(
            F.min("record_id").alias("cluster_id"),
            count("*").alias("records"),
            (F.min("number") != F.max("number"))
            .eqNullSafe(True)
            .alias("numbers_conflict"),
            latest_non_empty("number").alias("corporate_number"),
            *(latest_non_empty(field).alias(field) for field in fields),
        )
    )
    return merged.drop("cluster")


def likely_duplicates(
    companies: DataFrame, threshold: float = DUPLICATE_SIMILARITY
) -> DataFrame:
    """Find all pairs of companies in the same prefecture with similar names and no conflicting corporate numbers.

    The corporate number is part of the blocking key, so pairs with different numbers are never generated. A
    company without a number searches its whole prefecture; one with a number searches only that number's block.
    """
    number = col("corporate_number")
    keyed = materialized(
        companies.filter(col("prefecture_code").isNotNull())
        .select(
            "company_id",
            "prefecture_code",
            number,
            build_name_key(col("company_name")).alias("name"),
        )
        .filter(col("name").isNotNull())
    )
    number_block = array("prefecture_code", number).alias("block")
    prefecture_block = array("prefecture_code").alias("block")
    by_number = keyed.filter(number.isNotNull()).select(
        number_block, "name", "company_id"
    )
    shared_blocks = by_number.groupBy("block").count().filter(col("count") > 1)
    with_shared_number = salted_join(
        by_number, shared_blocks, ["block"], ["company_id"], "left_semi"
    )
    queries = materialized(
        keyed.filter(number.isNull())
        .select(prefecture_block, "name", "company_id")
        .union(with_shared_number)
    )
    candidates = keyed.select(prefecture_block, "name", "company_id").union(
        queries.filter(size("block") > 1)
    )

    # Match distinct names first, then join only the matches back to their companies.
    index = NameIndex(
        candidates.select("block", "name", col("name").alias("id")).distinct(),
        threshold,
    )
    name_matches = index.all_matches(queries.select("block", "name").distinct())
    query_matches = salted_join(
        queries, name_matches, ["name", "block"], ["company_id"], "inner"
    )
    candidate_companies = candidates.toDF("block", "id", "other_id")
    pairs = salted_join(
        candidate_companies,
        query_matches,
        ["id", "block"],
        ["other_id"],
        "inner",
        fans_out=True,
    )
    return (
        pairs.filter(col("company_id") != col("other_id"))
        .select(
            least("company_id", "other_id").alias("company_id_a"),
            greatest("company_id", "other_id").alias("company_id_b"),
            "similarity",
        )
        .distinct()
    )
