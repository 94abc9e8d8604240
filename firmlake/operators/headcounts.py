"""Headcount trends and growth rates from irregularly spaced observations."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lit,
    shiftleft,
    trunc,
    try_divide,
    unix_date,
    when,
)

GROWTH_DAYS = 365

_COUNT_BITS = 31


def pack_observations(headcounts: DataFrame) -> DataFrame:
    """Drop null or negative counts and bit-pack the date and count into a single long, ``observation``.

    The maximum packed value is the latest observation, with ties going to the highest count. Spark can use hash
    aggregation on a long, whereas a struct would force a sort.
    """
    packed = shiftleft(unix_date("observed_on").cast("long"), _COUNT_BITS) + col(
        "employee_count"
    )
    valid_headcounts = headcounts.filter(col("employee_count") >= 0)
    return valid_headcounts.select(
        "company_id", "observed_on", packed.alias("observation")
    )


def unpack_headcount(observation: Column) -> Column:
    """Extract the headcount from a packed observation."""
    return observation.bitwiseAND(2**_COUNT_BITS - 1).cast("int")


def growth_rate(current: Column, prior: Column) -> Column:
    """Return the relative growth between two headcounts, or 0 if either is null or the prior count is zero."""
    return coalesce(try_divide(current - prior, prior), lit(0.0))


def growth(
    companies: DataFrame, headcounts: DataFrame, as_of: date, days: int = GROWTH_DAYS
) -> DataFrame:
    """Add each company's latest headcounts at ``as_of`` and ``days`` earlier, and the growth rate between them."""
    is_prior = col("observed_on") <= as_of - timedelta(days=days)
    counts = (
        pack_observations(headcounts.filter(col("observed_on") <= as_of))
        .groupBy("company_id")
        .agg(
            unpack_headcount(F.max("observation")).alias("current_count"),
            unpack_headcount(F.max(when(is_prior, col("observation")))).alias(
                "prior_count"
            ),
        )
    )
    rate = growth_rate(col("current_count"), col("prior_count"))
    return companies.join(counts, "company_id", "left").withColumn(
        "employee_growth_rate", rate
    )


def compute_monthly_trend(companies: DataFrame, headcounts: DataFrame) -> DataFrame:
    """Return each known company's latest headcount per month and its change from the previous observed month."""
    monthly_counts = (
        pack_observations(headcounts)
        .groupBy("company_id", trunc("observed_on", "month").alias("month_start"))
        .agg(unpack_headcount(F.max("observation")).alias("employee_count"))
        .join(companies.select("company_id"), "company_id")
    )
    window = Window.partitionBy("company_id").orderBy("month_start")
    previous_count = lag("employee_count").over(window)
    change = col("employee_count") - previous_count
    return monthly_counts.withColumns(
        {
            "previous_month": lag("month_start").over(window),
            "headcount_change": change,
            "growth_rate": try_divide(change, previous_count),
        }
    )
