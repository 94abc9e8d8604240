"""Numeric helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    floor,
    greatest,
    least,
    lit,
    raise_error,
    rint,
    signum,
    try_sum,
)


def round_exact(value: Column, places: int) -> Column:
    """Round a double half-to-even based on its exact binary value, as Python and C do.

    Spark's built-in functions use the shortest decimal representation, so they treat 0.12345 as a tie although
    its stored value is slightly higher. Splitting the value into high and low parts makes both scaled products
    exact, and therefore the comparison with the midpoint. Valid for up to six decimal places and values below
    one million. Pass a plain column, since the expression references it several times.
    """
    scale = float(10**places)
    high = value.cast("float").cast("double")
    midpoint = floor(value * scale) + 0.5
    direction = signum((high * scale - midpoint) + (value - high) * scale)
    return rint(midpoint + direction * 0.25) / scale


def clamped_ratio(value: Column, cap: float) -> Column:
    """Return ``value / cap`` clamped to [0, 1], treating null as 0."""
    return least(greatest(value / cap, lit(0.0)), lit(1.0))


def exact_sum(amount: Column) -> Column:
    """Sum integer amounts, treating null as 0. Overflow raises an error regardless of ANSI mode."""
    return coalesce(
        try_sum(coalesce(amount, lit(0))), raise_error("a total overflows 64 bits")
    )
