"""DuckDB SQL expression builders for the reference queries in the other ``*_sql`` modules.

The reference queries define each plan's expected output as simply as possible, even if that means comparing all pairs.
They share no code with the Spark implementation and assume the plans' default arguments.
"""

import unicodedata

SCORE_DATE = "DATE '2026-06-30'"
RUN_TIME = "TIMESTAMPTZ '2026-07-01 00:00:00+00'"
FRESH_FROM = "TIMESTAMPTZ '2026-06-29 00:00:00+00'"
KNOWN_TYPES = "('job_posting', 'news', 'funding', 'ir_filing')"
JAPANESE = r"[\x{3040}-\x{30FF}\x{4E00}-\x{9FFF}\x{FF00}-\x{FFEF}]"
LATIN = r"[A-Za-z\x{AA}\x{B5}\x{BA}\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}]"

# Deduplicated source tables.
RECORDS = "(SELECT DISTINCT ON (record_id) * FROM company_records)"
ACTIVITIES = "(SELECT DISTINCT * FROM activities)"
EVENTS = "(SELECT DISTINCT * FROM crm_events)"

# DuckDB only supports NFC, so compatibility characters are mapped explicitly: Latin-1, width variants and some symbols.
_COMPATIBILITY_CHARS = [
    *map(chr, range(0xA0, 0xC0)),
    *map(chr, range(0xFF01, 0xFFA0)),
    *"　…㈱㈲￥Ⓚϓ",
]
_NFKC_MAPPINGS = {
    old: new
    for old in _COMPATIBILITY_CHARS
    if (new := unicodedata.normalize("NFKC", old)) != old
}


def nfkc(text: str) -> str:
    """Apply NFKC normalisation, limited to the characters used in Japanese business text."""
    char_map = {old: new for old, new in _NFKC_MAPPINGS.items() if len(new) == 1}
    expr = f"translate({text}, {_quote_literal(''.join(char_map))}, {_quote_literal(''.join(char_map.values()))})"
    for old, new in _NFKC_MAPPINGS.items():
        if old not in char_map:
            expr = f"replace({expr}, {_quote_literal(old)}, {_quote_literal(new)})"
    return f"nfc_normalize({expr})"


def strip(text: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    whitespace = r"[\t-\r\x1C-\x1F\x85\p{Z}]"
    return f"regexp_replace({text}, '^{whitespace}+|{whitespace}+$', '', 'g')"


def folded_digits(text: str) -> str:
    """Extract the digits 0-9 after NFKC normalisation."""
    return f"regexp_replace({nfkc(text)}, '[^0-9]', '', 'g')"


def with_address_keys(table: str) -> str:
    """Replace ``email`` and ``phone`` with normalised match keys and deduplicate the rows."""
    return f"""(SELECT DISTINCT * REPLACE (nullif(lower({strip(nfkc("email"))}), '') AS email,
        nullif({folded_digits("phone")}, '') AS phone) FROM {table})"""


def normalized_name(name: str) -> str:
    """Normalise a company name: apply NFKC, remove joint-stock legal forms and trim whitespace."""
    return strip(f"replace(replace({nfkc(name)}, '株式会社', ''), '(株)', '')")


def name_key(name: str) -> str:
    """Return the normalised company name in lower case, or null if it is empty."""
    return f"nullif(lower({normalized_name(name)}), '')"


def match_key(name: str) -> str:
    """Trim a company name and remove at most one leading joint-stock legal form."""
    return rf"regexp_replace(trim({name}, ' '), '^(株式会社|（株）|\(株\))', '')"


def trigrams(key: str) -> str:
    """Return the distinct trigrams of a key after padding it with spaces."""
    return f"list_distinct([substr('  ' || {key} || ' ', i, 3) FOR i IN generate_series(1, length({key}) + 1)])"


def similarity(left: str, right: str) -> str:
    """Compute the Jaccard similarity of two sets."""
    return f"(len(list_intersect({left}, {right})) / len(list_distinct({left} || {right})))"


def is_garbled(text: str) -> str:
    """Check whether the text shows signs of encoding corruption (mojibake)."""
    artifact_count = rf"len(regexp_extract_all({nfkc(text)}, '[\x80-\xBF]'))"
    return f"coalesce(contains({text}, chr(65533)) OR {artifact_count} > greatest(2, length({nfkc(text)}) / 5), false)"


def primary_script(text: str) -> str:
    """Detect the primary script of the text."""
    return f"""CASE WHEN coalesce({text}, '') = '' THEN 'empty'
        WHEN regexp_matches({text}, '{JAPANESE}') THEN 'japanese'
        WHEN regexp_matches({text}, '{LATIN}') THEN 'latin' ELSE 'unknown' END"""


def size_segment(headcount: str) -> str:
    """Bucket a headcount into a size segment."""
    return f"""CASE WHEN {headcount} < 50 THEN 'small' WHEN {headcount} < 300 THEN 'mid'
        WHEN {headcount} >= 300 THEN 'enterprise' END"""


def record_errors(is_invalid_headcount: str = "employee_count < 0") -> str:
    """Return the list of validation errors for the company columns in scope."""
    return rf"""[message FOR message IN [
        CASE WHEN coalesce(company_name, '') = '' THEN 'company_name is required' END,
        CASE WHEN NOT regexp_full_match(corporate_number, '(\p{{Nd}}{{13}}\n?)?')
            THEN 'invalid corporate_number: ' || corporate_number END,
        CASE WHEN NOT regexp_full_match(postal_code, '(\p{{Nd}}{{3}}-?\p{{Nd}}{{4}}\n?)?')
            THEN 'invalid postal_code: ' || postal_code END,
        CASE WHEN {is_invalid_headcount} THEN 'employee_count must be a non-negative integer' END
    ] IF message IS NOT NULL]"""


def json_object(text: str) -> str:
    """Return the text if it is a single valid JSON object, otherwise null."""
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text} END END"


def json_member(document: str, field: str, *allowed_types: str) -> str:
    """Extract a JSON field as text if its type is in ``allowed_types`` (``string``, ``integer``), otherwise null."""
    types = ", ".join(
        {"string": "'VARCHAR'", "integer": "'BIGINT', 'UBIGINT'"}[name]
        for name in allowed_types
    )
    return f"CASE WHEN json_type({document}, '$.{field}') IN ({types}) THEN {document} ->> '$.{field}' END"


def stable_uuid(natural_key: str) -> str:
    """Derive a deterministic UUID from a natural key."""
    digest = f"sha256({natural_key})"
    return f"""concat_ws('-', {digest}[1:8], {digest}[9:12], '8' || {digest}[14:16], '8' || {digest}[18:20],
        {digest}[21:32])"""


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def period_start(timestamp: str, minutes: int) -> str:
    """Truncate a timestamp to the start of its epoch-aligned period."""
    return f"to_timestamp(epoch_us({timestamp}) // {minutes * 60_000_000} * {minutes * 60})"


def elapsed(start: str, end: str, unit_seconds: int) -> str:
    """Return the time between two timestamps in fractional units of ``unit_seconds``."""
    return f"((epoch_us({end}) - epoch_us({start})) / {unit_seconds}e6)"


def round_double(value: str, places: int = 4) -> str:
    """Round a double based on its exact binary value."""
    return f"printf('%.{places}f', ({value})::DOUBLE)::DOUBLE"


def percentile(value: str, percent: int) -> str:
    """Build an aggregate that returns the nearest-rank percentile of the non-null values."""
    return f"(list({value} ORDER BY {value} NULLS LAST))[(count({value}) * {percent} + 99) // 100]"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"
