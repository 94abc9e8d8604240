"""Load lake tables into the relational serving store."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count, lit

from firmlake.functions.json_values import to_json_object
from firmlake.operators.constraints import validate_for_serving
from firmlake.sources.files import materialized
from firmlake.sources.lake import Dataset
from firmlake.sources.serving import (
    COMPANIES,
    SERVING_TABLES,
    ServingStore,
    ServingTable,
)


def rejected_rows(ops: str, table: ServingTable) -> Dataset:
    """Return the dataset of rows rejected by a table's latest load, stored as JSON with the reject reason."""
    return Dataset(
        f"{ops}/serving_rejects/{table.name}",
        "row_id string, reject_reason string, row string",
    )


def publish(
    store: ServingStore, ops: str, companies: DataFrame, **child_tables: DataFrame
) -> DataFrame:
    """Upsert the company master, then the child tables that reference it, passed by table name.

    Rows that violate a constraint are rejected instead of failing the load. Returns the row counts per table:
    input rows (``offered``), total rows in the store (``loaded``) and ``rejected`` rows.
    """
    store.create_tables()
    reports = [
        _load_table(store, ops, COMPANIES, validate_for_serving(companies, COMPANIES))
    ]
    rejected_companies = rejected_rows(ops, COMPANIES).read(companies.sparkSession)
    loaded_companies = companies.join(
        rejected_companies, col("company_id") == col("row_id"), "left_anti"
    )
    for name, df in child_tables.items():
        table = SERVING_TABLES[name]
        reports.append(
            _load_table(
                store, ops, table, validate_for_serving(df, table, loaded_companies)
            )
        )
    store.create_indexes()
    return reduce(DataFrame.union, reports)


def _load_table(
    store: ServingStore, ops: str, table: ServingTable, validated_df: DataFrame
) -> DataFrame:
    validated_df = materialized(validated_df)
    rejects = rejected_rows(ops, table)
    valid_df = validated_df.filter(col("reject_reason").isNull()).drop("reject_reason")
    # The upsert is lazy and returns the rows the store rejects, so writing the rejects is the action that runs it.
    rejected_df = validated_df.filter(col("reject_reason").isNotNull()).unionByName(
        store.upsert(valid_df, table)
    )
    row_id = concat_ws("|", *table.key).alias("row_id")
    rejects.overwrite(
        rejected_df.select(
            row_id, "reject_reason", to_json_object(*valid_df.columns).alias("row")
        )
    )
    return rejects.read(validated_df.sparkSession).agg(
        lit(table.name).alias("table_name"),
        lit(validated_df.count()).cast("bigint").alias("offered"),
        lit(store.count(table)).cast("bigint").alias("loaded"),
        count("*").alias("rejected"),
    )
