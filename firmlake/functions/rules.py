"""Validation rules for company records. Each returns its error message, or null if the value is valid."""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, concat, lit, when

from firmlake.functions.text import is_non_empty

# Minimum fraction of records in a batch that must pass validation.
MIN_PASS_RATE = 0.995

# Identifier formats; digits of any script are accepted.
CORPORATE_NUMBER_FORMAT = r"\p{Nd}{13}"
POSTAL_CODE_FORMAT = r"\p{Nd}{3}-?\p{Nd}{4}"

# Validation error messages; the invalid value is appended after the colon.
NAME_ERROR = "company_name is required"
CORPORATE_NUMBER_ERROR = "invalid corporate_number: "
POSTAL_CODE_ERROR = "invalid postal_code: "
HEADCOUNT_ERROR = "employee_count must be a non-negative integer"


def name_error(name: Column) -> Column:
    """Check that the name is not null or empty. Whitespace-only names pass."""
    return when(~is_non_empty(name), NAME_ERROR)


def number_error(number: Column, cleaned: Column | None = None) -> Column:
    """Check that a corporate number, if present, has 13 digits. Validates ``cleaned`` instead when provided."""
    is_valid = _matches_pattern(
        number if cleaned is None else cleaned, CORPORATE_NUMBER_FORMAT
    )
    return when(
        is_non_empty(number) & ~is_valid, concat(lit(CORPORATE_NUMBER_ERROR), number)
    )


def postal_error(code: Column) -> Column:
    """Check that a postal code, if present, has three digits, an optional hyphen and four digits."""
    is_valid = _matches_pattern(code, POSTAL_CODE_FORMAT)
    return when(is_non_empty(code) & ~is_valid, concat(lit(POSTAL_CODE_ERROR), code))


def validate_headcount(employee_count: Column) -> Column:
    """Check that a headcount, if present, is non-negative."""
    return when(employee_count < 0, HEADCOUNT_ERROR)


def build_error_array(*errors: Column) -> Column:
    """Combine the error messages of failed rules into an array, preserving their order."""
    return array_compact(array(*errors))


def _matches_pattern(value: Column, pattern: str) -> Column:
    """Match the entire value, allowing the trailing newline left by line-based exports."""
    return value.rlike(rf"\A{pattern}\n?\z")
