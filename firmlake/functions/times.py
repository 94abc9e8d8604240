"""UTC date and time arithmetic on epoch offsets, independent of the session time zone."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    lpad,
    pmod,
    regexp_replace,
    timestamp_micros,
    translate,
    unix_micros,
    unix_seconds,
    when,
)

# Durations in microseconds, the unit of Spark's timestamps.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# ISO 8601 timestamp in extended or basic format, followed by a time zone designator.
_ISO_EXTENDED_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:[.,]\d+)?)?"
_ISO_BASIC_PATTERN = r"\d{8}T\d{4}(?:\d\d(?:[.,]\d+)?)?"
_ISO_TIMESTAMP_PATTERN = (
    rf"\A(?:{_ISO_EXTENDED_PATTERN}|{_ISO_BASIC_PATTERN})(?:Z|[+-]\d\d(?::?\d\d)?)\z"
)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of the given day."""
    return datetime.combine(day, time.min, UTC)


def start_of_next_day(day: date) -> datetime:
    """Return midnight UTC at the start of the next day, which is when the jobs for ``day`` run."""
    return start_of_day(day + timedelta(days=1))


def utc_today() -> date:
    """Return the current UTC date."""
    return datetime.now(UTC).date()


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / (MICROS_PER_DAY // MICROS_PER_SECOND)).cast("int")
    )


def is_in_dates(column_name: str, dates: Iterable[date]) -> Column:
    """Like ``isin`` for a date column, but built in one JVM call rather than several per date."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return expr(f"`{column_name}` IN ({literals})" if literals else "false")


def utc_hour(instant: Column) -> Column:
    """Return the UTC hour of a timestamp as a two-digit string."""
    return lpad(
        floor(pmod(unix_micros(instant), lit(MICROS_PER_DAY)) / MICROS_PER_HOUR).cast(
            "string"
        ),
        2,
        "0",
    )


def truncate_to_period(instant: Column, period_micros: int) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned period of ``period_micros`` microseconds."""
    micros = unix_micros(instant)
    return timestamp_micros(micros - pmod(micros, lit(period_micros)))


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def delay(start: Column | str, end: Column | str) -> Column:
    """Like ``elapsed_micros``, but return null for a negative duration, which indicates clock skew."""
    micros = elapsed_micros(start, end)
    return when(micros >= 0, micros)


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with ``Z`` or an offset; return null for anything else, including invalid dates."""
    with_seconds = regexp_replace(
        translate(text, ",", "."), r"T\d\d:?\d\d(?=[Z+-])", "$0:00"
    )
    extended = regexp_replace(
        with_seconds, r"\A(\d{4})-?(\d\d)-?(\d\dT\d\d):?(\d\d):?", "$1-$2-$3:$4:"
    )
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), extended.try_cast("timestamp"))
