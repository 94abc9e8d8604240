"""Unicode-aware text cleaning that runs entirely in the JVM."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    nullif,
    reflect,
    regexp_replace,
    sha2,
    translate,
    when,
)

# All Unicode whitespace characters; the ideographic space U+3000 has the highest code point.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"


def normalize_nfkc(text: Column) -> Column:
    """Normalize width and compatibility variants with NFKC, so that ``㈱ＡＢＣ`` becomes ``(株)ABC``.

    Spark has no built-in function for this but bundles ICU, which is three times as fast as a pandas
    UDF. Catalyst treats any ``reflect`` call as nondeterministic: select the result as a column before
    joining or aggregating on it, and filter first wherever predicate pushdown is needed.
    """
    return when(
        text.isNotNull(), reflect(lit(_ICU_NORMALIZER), lit("compose"), text, lit(True))
    )


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` only removes U+0020."""
    return btrim(text, lit(WHITESPACE))


def is_non_empty(text: Column) -> Column:
    """Return true unless the text is null or empty. Whitespace-only text counts as non-empty."""
    return text.isNotNull() & (text != "")


def empty_to_null(text: Column) -> Column:
    """Convert the empty string to null, so that it never matches as a join key."""
    return nullif(text, lit(""))


def extract_digits(text: Column) -> Column:
    """Extract the decimal digits of any script without normalizing them."""
    return regexp_replace(text, r"\P{Nd}+", "")


def extract_normalized_digits(text: Column) -> Column:
    """Extract the ASCII digits 0-9 after NFKC normalization."""
    return regexp_replace(normalize_nfkc(text), "[^0-9]+", "")


def joined_integer(text: Column) -> Column:
    """Parse all digits in free text as one integer (``1,234名`` is 1234); null if there are none or on overflow."""
    return translate(extract_digits(text), *_build_digit_translation()).try_cast("int")


def stable_uuid(seed: Column) -> Column:
    """Derive a deterministic UUID from the SHA-256 of ``seed``, so that row ids are stable across reruns."""
    return regexp_replace(
        sha2(seed, 256), "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "$1-$2-8$3-8$4-$5"
    )


@cache
def _build_digit_translation() -> tuple[str, str]:
    """Return all Unicode decimal digits and their ASCII equivalents."""
    unicode_digits = "".join(filter(str.isdecimal, map(chr, range(0x20000))))
    return unicode_digits, "".join(
        str(unicodedata.decimal(digit)) for digit in unicode_digits
    )
