"""Language and encoding checks for text shown to Japanese readers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    encode,
    format_string,
    length,
    lit,
    regexp_count,
    regexp_replace,
    try_validate_utf8,
    when,
)

from firmlake.functions.text import is_non_empty, normalize_nfkc

# Hiragana and katakana, common kanji, and full-width and half-width forms.
JAPANESE_CHAR_PATTERN = r"[\x{3040}-\x{30FF}\x{4E00}-\x{9FFF}\x{FF00}-\x{FFEF}]"
# Letters up to the end of Latin Extended-B.
LATIN_CHAR_PATTERN = r"[A-\x{24F}&&\p{L}]"
# UTF-8 continuation bytes as they appear when decoded as Latin-1.
CONTINUATION_BYTE_PATTERN = r"[\x80-\xBF]"
REPLACEMENT_CHARACTER = "\ufffd"

# Continuation bytes indicate mojibake when they reach this count and also exceed this fraction of the text.
MIN_CONTINUATION_BYTES = 3
MAX_CONTINUATION_BYTE_RATIO = 0.2

# Error messages for the language check.
EMPTY_ERROR = "empty content"
MOJIBAKE_ERROR = "mojibake / encoding corruption suspected"
LANGUAGE_ERROR = "no Japanese characters found (primary=%s)"


def count_characters(text: Column, character_class: str) -> Column:
    """Count the code points in the text that match a regex character class."""
    return length(text) - length(regexp_replace(text, f"{character_class}+", ""))


def has_japanese(text: Column) -> Column:
    """Return true if the text contains at least one Japanese character."""
    return text.isNotNull() & text.rlike(JAPANESE_CHAR_PATTERN)


def detect_primary_script(text: Column) -> Column:
    """Return ``japanese`` if any Japanese character is present, otherwise ``latin``, ``unknown`` or ``empty``."""
    return (
        when(text.rlike(JAPANESE_CHAR_PATTERN), "japanese")
        .when(text.rlike(LATIN_CHAR_PATTERN), "latin")
        .when(is_non_empty(text), "unknown")
        .otherwise("empty")
    )


def is_garbled(text: Column) -> Column:
    """Detect mojibake: a replacement character, or a high ratio of continuation bytes after NFKC normalization."""
    normalized = normalize_nfkc(text)
    byte_count = regexp_count(normalized, lit(CONTINUATION_BYTE_PATTERN))
    exceeds_ratio = when(
        byte_count >= MIN_CONTINUATION_BYTES,
        byte_count / length(normalized) > MAX_CONTINUATION_BYTE_RATIO,
    )
    is_corrupt = text.contains(REPLACEMENT_CHARACTER) | exceeds_ratio
    # Only characters in these ranges can indicate corruption, even after normalization, so most texts skip the check.
    return coalesce(
        when(text.rlike(r"[\x80-\x{2FFF}\x{FFE0}-\x{FFFD}]"), is_corrupt), lit(False)
    )


def passes_language_check(text: Column) -> Column:
    """Return true if the text passes the language check with Japanese required."""
    return has_japanese(text) & ~is_garbled(text)


def is_displayable(text: Column) -> Column:
    """Return true for uncorrupted Japanese or Latin text. Digits or symbols alone are not worth displaying."""
    return detect_primary_script(text).isin("japanese", "latin") & ~is_garbled(text)


def language_errors(text: Column, require_japanese: bool = True) -> Column:
    """Return the text's error messages, encoding errors first, or an empty array if it passes."""
    is_wrong_language = lit(require_japanese) & ~has_japanese(text)
    errors = array(
        when(is_garbled(text), MOJIBAKE_ERROR),
        when(
            is_wrong_language,
            format_string(LANGUAGE_ERROR, detect_primary_script(text)),
        ),
    )
    return when(is_non_empty(text), array_compact(errors)).otherwise(
        array(lit(EMPTY_ERROR))
    )


def undo_latin1(text: Column) -> Column:
    """Recover UTF-8 text that was decoded as Latin-1; return null if that could not have produced the input."""
    is_latin1 = text.rlike(r"\A[\x00-\xFF]*+\z")
    return try_validate_utf8(encode(when(is_latin1, text), "ISO-8859-1").cast("string"))
