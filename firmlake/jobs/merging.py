"""Write a deduplicated copy of the company master, and of its fact tables remapped to the survivor ids."""

from pyspark.sql import DataFrame

from firmlake.jobs.contacts import CONTACTS_SCHEMA
from firmlake.operators.merging import find_merges, remap_to_survivors
from firmlake.sources import tables
from firmlake.sources.lake import Dataset, KeyedTable, Lake

SCHEMAS = {**tables.SCHEMAS, "contacts": CONTACTS_SCHEMA}


def merged_table(gold: str, name: str) -> Dataset:
    """Return the post-merge dataset for the company master or one of its fact tables."""
    return Dataset(f"{gold}/merged/{name}", SCHEMAS[name])


def merge_audit_log(ops: str) -> KeyedTable:
    """Return the audit table holding the last row of each merged duplicate company and its survivor id."""
    return KeyedTable(
        f"{ops}/merged_companies",
        f"{tables.COMPANIES}, survivor_id string",
        ("company_id",),
    )


def merge_company_master(
    companies: DataFrame, lake: Lake, **facts: DataFrame
) -> DataFrame:
    """Write the merged master and the distinct rows of ``facts``, passed by table name. Return the merge mapping.

    The outputs depend only on the inputs, which are not modified, so an interrupted run can safely be rerun.
    """
    merges = find_merges(companies)
    merge_audit_log(lake.ops).upsert(companies.join(merges, "company_id"))
    for name, fact_df in facts.items():
        merged_table(lake.gold, name).overwrite(
            remap_to_survivors(fact_df.distinct(), merges, fact_df.columns)
        )
    merged_table(lake.gold, "companies").overwrite(
        companies.join(merges, "company_id", "left_anti")
    )
    return merges
