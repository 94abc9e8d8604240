"""Change data capture (CDC) between gold company snapshots. Each change has a ``before`` and an ``after`` struct."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    concat,
    concat_ws,
    equal_null,
    lit,
    max_by,
    min_by,
    regexp_extract,
    size,
    struct,
    when,
)

from firmlake.functions.json_values import to_json_object
from firmlake.operators.dimension import TRACKED_COLUMNS, row_key
from firmlake.operators.intent import SCORES

CDC_COLUMNS = (*TRACKED_COLUMNS, *SCORES)


def to_published_snapshot(scored_dimension: DataFrame) -> DataFrame:
    """Return each ``company_id`` with its published values in an ``after`` struct."""
    after = struct(row_key().alias("row_key"), "corporate_number", *CDC_COLUMNS)
    return scored_dimension.select("company_id", after.alias("after"))


def diff_snapshots(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Compare two ``to_published_snapshot`` results and return companies that are new or differ in a CDC column."""
    joined = current.join(
        previous.select("company_id", col("after").alias("before")),
        "company_id",
        "left",
    )
    return joined.filter(_is_change())


def compute_net_changes(changes: DataFrame) -> DataFrame:
    """Merge changes from multiple versions into one flat row per company, ignoring reverted values."""
    before_after = min_by("before", "version").alias("before"), max_by(
        "after", "version"
    ).alias("after")
    net_changes = changes.groupBy("company_id").agg(*before_after).filter(_is_change())
    return net_changes.select(
        when(col("before").isNull(), "insert").otherwise("update").alias("change_type"),
        "after.row_key",
        "company_id",
        "after.corporate_number",
        _changed_fields().alias("changed_fields"),
        *(f"after.{name}" for name in CDC_COLUMNS),
    )


def change_payload() -> Column:
    """Serialize a ``compute_net_changes`` row as a JSON object with only the company id and the changed fields."""

    def to_json_member(name: str) -> Column:
        return regexp_extract(to_json_object(name), r"(?s)\A\{(.*)\}\z", 1)

    changed_members = (
        when(array_contains("changed_fields", name), to_json_member(name))
        for name in CDC_COLUMNS
    )
    return concat(
        lit("{"),
        concat_ws(",", to_json_member("company_id"), *changed_members),
        lit("}"),
    )


def _changed_fields() -> Column:
    names = (
        when(~equal_null(f"before.{name}", f"after.{name}"), name)
        for name in CDC_COLUMNS
    )
    return array_compact(array(*names))


def _is_change() -> Column:
    return col("before").isNull() | (size(_changed_fields()) > 0)
