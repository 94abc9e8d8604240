"""Strict JSON parsing with Spark's built-in parsers.

By default the parsers ignore trailing content and coerce types, so ``{"n": "52"} oops`` would be
accepted as a record containing the number 52. Feed validation must detect both problems.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    lit,
    schema_of_variant,
    struct,
    to_json,
    try_variant_get,
    when,
    xxhash64,
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def to_json_object(*columns: Column | str) -> Column:
    """Serialize columns to a JSON object, preserving nulls and microsecond precision."""
    return to_json(struct(*columns), LOSSLESS_JSON_OPTIONS)


def is_json(text: Column) -> Column:
    """Return true if the text is exactly one well-formed JSON value.

    The text is parsed as the first element of an array, followed by its own hash as a sentinel. The sentinel
    ends up as the second element only if the parser consumed exactly one complete value before it.
    """
    sentinel = xxhash64(text).cast("string")
    elements = from_json(
        concat(lit("["), text, lit(","), sentinel, lit("]")),
        "array<string>",
        STRICT_JSON_OPTIONS,
    )
    return F.slice(elements, 2, 2).eqNullSafe(array(sentinel))


def is_json_object(text: Column) -> Column:
    """Return true if the text is exactly one well-formed JSON object."""
    return text.rlike(r"\A\s*\{") & is_json(text)


def parse_json_object(text: Column, member_names: Sequence[str]) -> Column:
    """Parse the named top-level members of a JSON object; return null for any other input.

    Select the result as a column and read it with the ``get_*member`` functions. For duplicate keys, the
    last value is used.
    """
    return when(is_json_object(text), _parse_members(text, member_names))


def get_member(parsed: Column, name: str) -> Column:
    """Return the decoded text of a string member, or the JSON text of any other value."""
    return parsed["text"][name]


def get_string_member(parsed: Column, name: str) -> Column:
    """Return the member's text if it is a JSON string, otherwise null."""
    return when(_is_string(parsed["value"][name]), get_member(parsed, name))


def get_integer_member(parsed: Column, name: str) -> Column:
    """Return the member's text if it is a JSON integer of any size; null for ``"52"`` and ``52.0``."""
    text = get_member(parsed, name)
    return when(text.rlike(r"\A-?[0-9]+\z") & ~_is_string(parsed["value"][name]), text)


def get_truthy_member(parsed: Column, name: str) -> Column:
    """Like ``get_member``, but return null for false, zero, and an empty string, array or object."""
    text = get_member(parsed, name)
    is_falsy_literal = text.rlike(
        r"\A(?:false|-?0(?:\.0+)?(?:[eE][-+]?[0-9]+)?|\[\s*\]|\{\s*\})\z"
    )
    return when(
        (text != "") & (~is_falsy_literal | _is_string(parsed["value"][name])), text
    )


def get_string_array_member(parsed: Column, name: str) -> Column:
    """Return the top-level string elements of an array member, or null if the member is not an array."""
    elements = try_variant_get(parsed["value"][name], "$", "array<variant>")
    return F.filter(elements, _is_string).cast("array<string>")


def get_object_member(parsed: Column, name: str, member_names: Sequence[str]) -> Column:
    """Like ``parse_json_object``, but for a nested object."""
    text = get_member(parsed, name)
    return when(
        text.startswith("{") & ~_is_string(parsed["value"][name]),
        _parse_members(text, member_names),
    )


def _parse_members(text: Column, member_names: Sequence[str]) -> Column:
    """Parse each member twice: as a string to preserve number formatting, and as a variant to preserve its type."""

    def parse_as(data_type: str) -> Column:
        return from_json(
            text,
            ", ".join(f"`{name}` {data_type}" for name in member_names),
            STRICT_JSON_OPTIONS,
        )

    return struct(parse_as("string").alias("text"), parse_as("variant").alias("value"))


def _is_string(value: Column) -> Column:
    return schema_of_variant(value).eqNullSafe("STRING")
