"""Buying intent: aggregate each company's recent signals into features and scores."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from operator import add, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_add,
    explode,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from firmlake.functions.numbers import round_exact
from firmlake.functions.scoring import (
    MODEL_VERSION,
    SCORE_PLACES,
    Weights,
    compute_weighted_components,
    compute_intent_components,
)
from firmlake.functions.times import start_of_day, utc_day
from firmlake.operators.headcounts import (
    GROWTH_DAYS,
    unpack_headcount,
    growth,
    growth_rate,
    pack_observations,
)


class SignalWindow(NamedTuple):
    """A lookback window for one activity type, with inclusive age bounds in days."""

    activity_type: str
    min_age: int
    max_age: int

    def matters(self, start_date: date, end_date: date) -> Column:
        """Build a pushdown predicate for activities that fall in this window on any day of the date range."""
        return (
            (col("activity_type") == self.activity_type)
            & (
                col("activity_date")
                >= start_of_day(start_date - timedelta(days=self.max_age))
            )
            & (
                col("activity_date")
                < start_of_day(end_date - timedelta(days=self.min_age - 1))
            )
        )


SIGNAL_WINDOWS = {
    "job_postings_30d": SignalWindow("job_posting", 0, 29),
    "job_postings_prev_30d": SignalWindow("job_posting", 30, 59),
    "funding_events_90d": SignalWindow("funding", 0, 89),
    "news_mentions_30d": SignalWindow("news", 0, 29),
}
SIGNAL_TYPES = tuple(
    dict.fromkeys(window.activity_type for window in SIGNAL_WINDOWS.values())
)
FEATURES = (*SIGNAL_WINDOWS, "employee_growth_rate")
SCORES = ("hiring_intent", "growth_intent", "funding_intent", "composite_score")


def assign_signal_windows(activities: DataFrame, as_of: date) -> DataFrame:
    """Return the activities in a signal window on ``as_of``, with their company and the window index as ``slot``."""
    conditions = [window.matters(as_of, as_of) for window in SIGNAL_WINDOWS.values()]
    window_index = coalesce(
        *(when(condition, index) for index, condition in enumerate(conditions))
    )
    return activities.filter(reduce(or_, conditions)).select(
        "activity_id", "company_id", window_index.alias("slot")
    )


def signal_counts(signals: DataFrame) -> DataFrame:
    """Count the distinct ``assign_signal_windows`` rows per window for each company that has signals."""
    counts = [
        count_if(col("slot") == index).alias(name)
        for index, name in enumerate(SIGNAL_WINDOWS)
    ]
    return signals.distinct().groupBy("company_id").agg(*counts)


def with_signal_counts(
    companies: DataFrame, activities: DataFrame, as_of: date
) -> DataFrame:
    """Add the signal counts to each company, defaulting to 0."""
    counts = signal_counts(assign_signal_windows(activities, as_of))
    return companies.join(counts, "company_id", "left").fillna(0, list(SIGNAL_WINDOWS))


def with_summed_signals(
    companies: DataFrame, daily_counts: DataFrame, as_of: date
) -> DataFrame:
    """Add the same counts as ``with_signal_counts``, from ``signals`` pre-aggregated by company, type and ``dt``."""
    conditions = {
        name: (col("activity_type") == activity_type)
        & col("dt").between(as_of - timedelta(max_age), as_of - timedelta(min_age))
        for name, (activity_type, min_age, max_age) in SIGNAL_WINDOWS.items()
    }
    sums = [
        F.sum(when(condition, col("signals"))).alias(name)
        for name, condition in conditions.items()
    ]
    counts = (
        daily_counts.filter(reduce(or_, conditions.values()))
        .groupBy("company_id")
        .agg(*sums)
    )
    return companies.join(counts, "company_id", "left").fillna(0, list(SIGNAL_WINDOWS))


def with_scores(features: DataFrame, weights: Weights = Weights()) -> DataFrame:
    """Add the four component scores and ``composite_score``, which is summed before any rounding."""
    components = compute_intent_components()
    unrounded = features.withColumns(components).withColumn(
        "composite_score", reduce(add, compute_weighted_components(weights).values())
    )
    return unrounded.withColumns(
        {
            name: round_exact(col(name), SCORE_PLACES)
            for name in [*components, "composite_score"]
        }
    )


def explain_scores(scored: DataFrame, weights: Weights = Weights()) -> DataFrame:
    """Add ``leading_signal``, the largest weighted component (the first on ties), or null if the score is 0."""
    contributions = compute_weighted_components(weights)
    max_contribution = greatest(*contributions.values())
    top_component = coalesce(
        *(
            when(value == max_contribution, name)
            for name, value in contributions.items()
        )
    )
    return scored.withColumn(
        "leading_signal", when(max_contribution > 0, top_component)
    )


def score_companies(
    companies: DataFrame, activities: DataFrame, headcounts: DataFrame, as_of: date
) -> DataFrame:
    """Add the features and scores for ``as_of`` to every company."""
    features = with_signal_counts(
        growth(companies, headcounts, as_of), activities, as_of
    )
    return with_scores(features).withColumns(
        {"score_date": lit(as_of), "model_version": lit(MODEL_VERSION)}
    )


def compute_score_history(
    companies: DataFrame,
    activities: DataFrame,
    headcounts: DataFrame,
    dates: Sequence[date],
) -> DataFrame:
    """Compute the features and scores of every company on each date in a single pass over the signals."""
    spine = companies.select(
        "company_id", explode(lit(sorted(set(dates)))).alias("day")
    )
    scores = with_scores(
        compute_point_in_time_features(
            spine, activities, headcounts, min(dates), max(dates)
        )
    )
    return scores.withColumnRenamed("day", "score_date").withColumn(
        "model_version", lit(MODEL_VERSION)
    )


def compute_point_in_time_features(
    spine: DataFrame,
    activities: DataFrame,
    headcounts: DataFrame,
    start_date: date,
    end_date: date,
    as_known: bool = False,
) -> DataFrame:
    """Compute the features for each ``company_id`` and ``day`` pair in ``spine``.

    The pairs must be distinct and fall between ``start_date`` and ``end_date``. With ``as_known``, an activity counts
    only from its ingestion date, which prevents future data from leaking into training sets.

    To avoid a range join, each activity becomes a +1 delta on the day it enters a window and a -1 delta on the day
    it exits. Deltas are summed per company and day, and a running total over that short series gives the count on
    any day. Headcounts are forward-filled in the same pass by a running maximum of the packed observations.
    """
    events = _signal_steps(activities, start_date, end_date, as_known).unionByName(
        _headcount_steps(headcounts, end_date), allowMissingColumns=True
    )
    aggs = {**dict.fromkeys(SIGNAL_WINDOWS, F.sum), "current": F.max, "prior": F.max}
    daily = (
        events.filter(col("day") <= end_date)
        .groupBy("company_id", greatest("day", lit(start_date)).alias("day"))
        .agg(*(agg_func(name).alias(name) for name, agg_func in aggs.items()))
    )
    series = daily.withColumn("asked", lit(False)).unionByName(
        spine.select("company_id", "day", lit(True).alias("asked")),
        allowMissingColumns=True,
    )
    window = (
        Window.partitionBy("company_id")
        .orderBy("day", "asked")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = series.withColumns(
        {name: agg_func(name).over(window) for name, agg_func in aggs.items()}
    ).filter("asked")
    rate = growth_rate(
        unpack_headcount(col("current")), unpack_headcount(col("prior"))
    ).alias("employee_growth_rate")
    return totals.select("company_id", "day", *SIGNAL_WINDOWS, rate).fillna(
        0, list(SIGNAL_WINDOWS)
    )


def _signal_steps(
    activities: DataFrame, start_date: date, end_date: date, as_known: bool
) -> DataFrame:
    signals = activities.filter(
        reduce(
            or_,
            (
                window.matters(start_date, end_date)
                for window in SIGNAL_WINDOWS.values()
            ),
        )
    )
    event_date = utc_day(col("activity_date")).alias("dated")
    available_date = (
        utc_day(col("created_at")) if as_known else lit(start_date)
    ).alias("known")
    windows = [
        struct(*map(lit, (index, *window)))
        for index, window in enumerate(SIGNAL_WINDOWS.values())
    ]
    entry_date = greatest(date_add("dated", "min_age"), "known")
    exit_date = date_add("dated", col("max_age") + 1)
    delta = col("step")
    delta_cols = [
        when(col("slot") == index, delta).alias(name)
        for index, name in enumerate(SIGNAL_WINDOWS)
    ]
    return (
        signals.select(
            "activity_id", "company_id", "activity_type", event_date, available_date
        )
        .distinct()
        .select(
            "*",
            inline(array(*windows)).alias("slot", "window_type", "min_age", "max_age"),
        )
        .filter((col("activity_type") == col("window_type")) & (entry_date < exit_date))
        .withColumn("step", explode(lit([1, -1])))
        .select(
            "company_id",
            when(delta > 0, entry_date).otherwise(exit_date).alias("day"),
            *delta_cols
        )
    )


def _headcount_steps(headcounts: DataFrame, end_date: date) -> DataFrame:
    observations = pack_observations(headcounts.filter(col("observed_on") <= end_date))
    lag = col("lag")
    return observations.withColumn("lag", explode(lit([0, GROWTH_DAYS]))).select(
        "company_id",
        date_add("observed_on", lag).alias("day"),
        when(lag == 0, col("observation")).alias("current"),
        when(lag > 0, col("observation")).alias("prior"),
    )
