"""Buying-intent scoring: the weighted sum of four components, each between 0 and 1."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, rint, try_divide

from firmlake.functions.numbers import clamped_ratio

MODEL_VERSION = "v1.0.0"
SCORE_PLACES = 4
POINTS_PER_UNIT = 10**SCORE_PLACES

# Feature values at which each component saturates at 1.
FULL_HIRING_VELOCITY = 3.0
FULL_GROWTH_RATE = 0.5
FULL_FUNDING_EVENTS = 2.0
FULL_NEWS_MENTIONS = 10.0


class Weights(NamedTuple):
    """The weight of each component in the composite score, in summation order."""

    hiring: float = 0.35
    growth: float = 0.30
    funding: float = 0.25
    news: float = 0.10


def compute_intent_components() -> dict[str, Column]:
    """Compute the unrounded components from the feature columns, keyed by column name. Null features count as 0."""
    recent_postings = col("job_postings_30d")
    previous_postings = col("job_postings_prev_30d")
    # The ratio is undefined when a company has just started hiring; treat that as a steady hiring rate.
    velocity = coalesce(
        try_divide(recent_postings, previous_postings),
        (recent_postings > 0).cast("double"),
    )
    return {
        "hiring_intent": clamped_ratio(velocity, FULL_HIRING_VELOCITY),
        "growth_intent": clamped_ratio(col("employee_growth_rate"), FULL_GROWTH_RATE),
        "funding_intent": clamped_ratio(col("funding_events_90d"), FULL_FUNDING_EVENTS),
        "news_intent": clamped_ratio(col("news_mentions_30d"), FULL_NEWS_MENTIONS),
    }


def compute_weighted_components(weights: Weights) -> dict[str, Column]:
    """Compute each component's weighted contribution to the composite score."""
    return {
        component: col(f"{component}_intent") * weight
        for component, weight in weights._asdict().items()
    }


def score_to_points(score: Column) -> Column:
    """Convert a published score to integer ten-thousandths to avoid floating-point error in sums and comparisons."""
    return rint(score * POINTS_PER_UNIT).cast("long")
