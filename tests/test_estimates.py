"""Tests that sketch-based reports stay within their error bounds."""

import math
from collections import defaultdict

from pyspark.sql.functions import lit

from firmlake.operators.activities import ACTIVITY_TYPES
from firmlake.operators.monitoring import estimate_coverage
from firmlake.plans.monitoring import approx_freshness, approx_signal_coverage
from tests.brute_force import read_rows
from tests.support import at, values


def test_delay_percentiles_are_within_rank_error_bounds(spark, tables):
    delays = defaultdict(list)
    for row in read_rows(tables, "activities"):
        if (
            row["activity_type"] is not None
            and row["activity_date"]
            and row["created_at"] >= row["activity_date"]
        ):
            delays[row["activity_type"]].append(
                (row["created_at"] - row["activity_date"]).total_seconds() / 60
            )
    report = values(approx_freshness(spark, tables))
    assert [row[:2] for row in report] == sorted(
        (activity_type, len(group)) for activity_type, group in delays.items()
    )
    for activity_type, count, *estimates in report:
        sorted_delays = sorted(delays[activity_type])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            low = max(1, math.floor((quantile - 0.002) * count))
            high = min(count, math.ceil((quantile + 0.002) * count))
            assert (
                sorted_delays[low - 1] - 1e-9
                <= estimate
                <= sorted_delays[high - 1] + 1e-9
            )


def test_coverage_estimate_is_within_five_percent(spark, tables):
    company_ids = defaultdict(list)
    for row in read_rows(tables, "activities"):
        if (
            row["company_id"] is not None
            and row["activity_date"]
            and row["activity_type"] in ACTIVITY_TYPES
        ):
            for period in (f"{row['activity_date']:%Y-%m}", "all"):
                company_ids[row["activity_type"], period].append(row["company_id"])
    report = values(approx_signal_coverage(spark, tables))
    assert [row[:3] for row in report] == sorted(
        (*group, len(ids)) for group, ids in company_ids.items()
    )
    for activity_type, period, _, estimate in report:
        exact_count = len(set(company_ids[activity_type, period]))
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_high_cardinality_coverage_estimate_ignores_duplicates_and_row_order(spark):
    activity_columns = {"activity_type": lit("news"), "activity_date": lit(at("06-01"))}
    unique_df = (
        spark.range(200_000, numPartitions=1)
        .selectExpr("string(id) AS company_id")
        .withColumns(activity_columns)
    )
    estimates = values(estimate_coverage(unique_df), "company_estimate")
    assert estimates == values(
        estimate_coverage(unique_df.union(unique_df).repartition(5)), "company_estimate"
    )
    assert abs(estimates[0] - 200_000) < 0.02 * 200_000
