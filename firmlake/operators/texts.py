"""Profile, validate and repair the texts shown to Japanese users."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, greatest, length, lit, when

from firmlake.functions import language
from firmlake.functions.numbers import round_exact
from firmlake.functions.text import is_non_empty

# Maps each text origin to the id and text columns of its source table.
TEXT_SOURCES = {
    "description": ("record_id", "business_description"),
    "title": ("activity_id", "title"),
    "summary": ("company_id", "summary_text"),
}


def union_texts(**tables: DataFrame) -> DataFrame:
    """Union the texts of several tables, keyed by origin, into ``origin``, ``text_id`` and ``text`` columns."""
    text_dfs = []
    for origin, table in tables.items():
        id_column, text_column = TEXT_SOURCES[origin]
        text_dfs.append(
            table.select(lit(origin), col(id_column).cast("string"), text_column)
        )
    return reduce(DataFrame.union, text_dfs).toDF("origin", "text_id", "text")


def with_language_profile(df: DataFrame, column: str) -> DataFrame:
    """Add a text's length, ratio of Japanese letters, Japanese and mojibake flags, and primary script."""
    text = coalesce(column, lit(""))
    japanese_count = col("_japanese")
    latin_count = col("_latin")
    counts = {
        "_japanese": language.count_characters(text, language.JAPANESE_CHAR_PATTERN),
        "_latin": language.count_characters(text, language.LATIN_CHAR_PATTERN),
    }
    profile = {
        "text_length": length(text),
        "japanese_ratio": round_exact(col("_ratio"), 3),
        "has_japanese": japanese_count > 0,
        "is_mojibake_suspect": language.is_garbled(text),
        "detected_primary": language.detect_primary_script(text),
    }
    return (
        df.withColumns(counts)
        .withColumn(
            "_ratio", japanese_count / greatest(japanese_count + latin_count, lit(1))
        )
        .withColumns(profile)
        .drop(*counts, "_ratio")
    )


def filter_displayable(df: DataFrame, column: str) -> DataFrame:
    """Keep the rows whose text is safe to display, and add its primary script."""
    text = col(column)
    return df.filter(language.is_displayable(text)).withColumn(
        "detected_primary", language.detect_primary_script(text)
    )


def route_text(text: Column, require_japanese: bool = True) -> Column:
    """Route a text to ``publish``, ``drop``, ``quarantine_encoding`` or ``quarantine_language``."""
    return (
        when(~is_non_empty(text), "drop")
        .when(language.is_garbled(text), "quarantine_encoding")
        .when(
            lit(require_japanese) & ~language.has_japanese(text), "quarantine_language"
        )
        .otherwise("publish")
    )


def with_routes(texts: DataFrame, require_japanese: bool = True) -> DataFrame:
    """Deduplicate texts and add their ``route`` and ``errors``. Only rejected texts are validated twice."""
    text = col("text")
    errors = when(col("route") == "publish", array()).otherwise(
        language.language_errors(text, require_japanese)
    )
    return (
        texts.distinct()
        .withColumn("route", route_text(text, require_japanese))
        .withColumn("errors", errors)
    )


def repair_texts(garbled_texts: DataFrame) -> DataFrame:
    """Add a ``status``, and ``repaired_text`` where reversing an incorrect Latin-1 decode gives valid Japanese."""
    repaired_text = col("repaired_text")
    return (
        garbled_texts.withColumn("repaired_text", language.undo_latin1(col("text")))
        .withColumn(
            "repaired_text",
            when(language.passes_language_check(repaired_text), repaired_text),
        )
        .withColumn(
            "status", when(repaired_text.isNull(), "recrawl").otherwise("repaired")
        )
    )
