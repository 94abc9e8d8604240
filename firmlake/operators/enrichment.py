"""Normalize company records and enrich them with sales segmentation attributes."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    lit,
    map_filter,
    map_from_arrays,
    map_zip_with,
    regexp_substr,
)

from firmlake.functions.names import normalized_name
from firmlake.functions.segments import region_by_name, size_segment
from firmlake.functions.text import extract_digits, strip

MAX_PREFECTURES = 1000


def normalize_companies(records: DataFrame) -> DataFrame:
    """Normalize the name, trim the address and remove non-digits from the corporate number."""
    return records.withColumns(
        {
            "company_name": normalized_name(col("company_name")),
            "corporate_number": extract_digits(col("corporate_number")),
            "address": strip(col("address")),
        }
    )


def enrich_companies(records: DataFrame) -> DataFrame:
    """Normalize records, add ``size_segment`` and ``region``, and merge their non-null values into ``attributes``."""
    derived = {
        "size_segment": size_segment(col("employee_count")),
        "region": region_by_name(col("prefecture")),
    }
    new_attrs = map_filter(
        map_from_arrays(lit(list(derived)), array(*derived)), lambda _, v: v.isNotNull()
    )
    existing_attrs = coalesce("attributes", create_map().cast("map<string,string>"))
    merged_attrs = map_zip_with(
        existing_attrs, new_attrs, lambda _, old, new: coalesce(new, old)
    )
    return (
        normalize_companies(records)
        .withColumns(derived)
        .withColumn("attributes", merged_attrs)
    )


def prefectures(code_lists: DataFrame) -> DataFrame:
    """Build the prefecture dimension from the code lists."""
    rows = code_lists.filter(col("kind") == "prefecture")
    return rows.select(
        col("code").alias("prefecture_code"), col("code_name").alias("prefecture_name")
    )


def build_industry_dimension(code_lists: DataFrame) -> DataFrame:
    """Build the industry dimension from the code lists."""
    rows = code_lists.filter(col("kind") == "industry")
    return rows.select(
        col("code").alias("industry_code"),
        col("code_name").alias("industry_name"),
        "sector",
    )


def with_sector(companies: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Add the ``sector`` of each company's industry, or null if the industry is not in the code lists."""
    return companies.join(
        build_industry_dimension(code_lists).drop("industry_name"),
        "industry_code",
        "left",
    )


def prefecture_of_address(address: Column, code_lists: DataFrame) -> Column:
    """Return the lowest code among prefectures whose name is a prefix of the address.

    There are only a few dozen names, so they are combined into one regex, in code order, to avoid a join.
    """
    prefecture_rows = (
        prefectures(code_lists)
        .orderBy("prefecture_code")
        .limit(MAX_PREFECTURES + 1)
        .collect()
    )
    if len(prefecture_rows) > MAX_PREFECTURES:
        raise ValueError(f"the code list holds more than {MAX_PREFECTURES} prefectures")
    code_by_name: dict[str, str] = {}
    for code, name in prefecture_rows:
        code_by_name.setdefault(name, code)
    if not code_by_name:
        return lit(None).cast("string")
    matched_name = regexp_substr(
        address, lit(rf"\A(?:{'|'.join(map(re.escape, code_by_name))})")
    )
    return map_from_arrays(lit(list(code_by_name)), lit(list(code_by_name.values())))[
        matched_name
    ]
