"""Join keys for matching companies and contacts.

Company names have three keys, from strictest to most lenient:

* ``match_key`` removes only a leading legal form. Exact entity resolution groups by it.
* ``normalized_name`` normalizes character width and removes the legal form anywhere. It is the stored clean name.
* ``build_name_key`` also ignores case. It is used for search and fuzzy matching.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    sort_array,
    trim,
)

from firmlake.functions.text import (
    empty_to_null,
    extract_normalized_digits,
    normalize_nfkc,
    strip,
)

# "Joint-stock company" in full, and abbreviated in full-width and in ASCII parentheses.
JOINT_STOCK = "株式会社"
JOINT_STOCK_WIDE = "（株）"
JOINT_STOCK_SHORT = "(株)"

CORPORATE_NUMBER_PATTERN = r"\A[0-9]{13}\z"


def match_key(name: Column) -> Column:
    """Trim the name and remove one leading joint-stock legal form, without normalizing width or case."""
    legal_forms = "|".join(
        map(re.escape, (JOINT_STOCK, JOINT_STOCK_WIDE, JOINT_STOCK_SHORT))
    )
    return regexp_replace(trim(name), rf"\A(?:{legal_forms})", "")


def normalized_name(name: Column) -> Column:
    """Apply NFKC, then remove joint-stock forms and outer whitespace. Case and other legal forms are preserved."""
    return strip(
        replace(replace(normalize_nfkc(name), lit(JOINT_STOCK)), lit(JOINT_STOCK_SHORT))
    )


def build_name_key(name: Column) -> Column:
    """Return the lowercased normalized name, or null if it is empty."""
    return empty_to_null(lower(normalized_name(name)))


def number_key(number: Column) -> Column:
    """Extract a corporate number's digits regardless of formatting; return null unless there are exactly 13."""
    return regexp_substr(
        extract_normalized_digits(number), lit(CORPORATE_NUMBER_PATTERN)
    )


def build_email_key(email: Column) -> Column:
    """Normalize an email address's character width, outer whitespace and case; return null if empty."""
    return empty_to_null(lower(strip(normalize_nfkc(email))))


def build_phone_key(phone: Column) -> Column:
    """Return the digits of a phone number, or null if it has none."""
    return empty_to_null(extract_normalized_digits(phone))


def trigrams(key: Column) -> Column:
    """Return the sorted, distinct code point trigrams of a key.

    The key is padded with two leading spaces and one trailing space, so a one-character name still has
    trigrams and the start of a name is weighted more heavily than its end.
    """
    padded = concat(lit("  "), key, lit(" "))
    return sort_array(
        array_distinct(regexp_extract_all(padded, lit("(?s)(?=(...))."), 1))
    )


def jaccard_similarity(
    intersection_size: Column, left_size: Column, right_size: Column
) -> Column:
    """Compute the Jaccard similarity of two sets from their sizes and the size of their intersection."""
    return intersection_size / (left_size + right_size - intersection_size)
