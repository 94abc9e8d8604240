"""Tests for physical plan properties that affect job scalability."""

import re

import pytest

from firmlake.__main__ import discover_plans
from tests.support import get_physical_plan


@pytest.fixture
def explain(spark, tables):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield lambda name: get_physical_plan(discover_plans()[name](spark, tables))
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize(
    "name",
    [
        "company_enrichment",
        "language_profile",
        "name_search",
        "top_prospects",
        "validate_raw_lines",
        "validation_failures",
    ],
)
def test_plan_avoids_python_udfs_cartesian_products_and_nested_loop_joins(
    explain, name
):
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", explain(name))


@pytest.mark.parametrize("name", ["delta_counts", "activity_features"])
def test_scan_uses_date_filter_pushdown_and_column_pruning(explain, name):
    (scan,) = re.findall(r"FileScan.*activities\.parquet.*", explain(name))
    assert "GreaterThanOrEqual(activity_date" in scan.partition("PushedFilters")[2]
    assert "raw_payload" not in scan and "title" not in scan


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("validate_raw_lines", 0),
        ("displayable_summaries", 0),
        ("latest_activity", 1),
        ("approx_freshness", 1),
    ],
)
def test_plan_has_expected_shuffle_count(explain, name, shuffles):
    assert explain(name).count("Exchange") == shuffles


def test_enrichment_deduplicates_without_sorting_wide_rows(explain):
    assert not re.search(r"Sort\b|SortAggregate", explain("company_enrichment"))


def test_filters_are_pushed_down_before_unicode_normalization(explain):
    scans = re.findall(r"FileScan.*activities\.parquet.*", explain("company_dossier"))
    title_scans = [scan for scan in scans if "title" in scan]
    assert title_scans and all(
        "LessThan(activity_date" in scan.partition("PushedFilters")[2]
        for scan in title_scans
    )
