"""DuckDB SQL equivalents of the plans in ``plans.quality``."""

from firmlake.plans import expressions_sql as x

VALIDATED_RECORDS = f"(SELECT *, {x.record_errors()} AS errors, len(errors) = 0 AS valid FROM {x.RECORDS})"

_TEXTS = f"""(
SELECT *, {x.is_garbled("text")} AS garbled, {x.primary_script("text")} AS script FROM (
    SELECT 'description' AS origin, record_id::VARCHAR AS text_id, business_description AS text FROM company_records
    UNION SELECT 'title', activity_id, title FROM activities
    UNION SELECT 'summary', company_id, summary_text FROM ai_summaries)
)"""

VALIDATION_FAILURES = (
    f"SELECT record_id, source, errors FROM {VALIDATED_RECORDS} WHERE NOT valid"
)

VALIDATION_SUMMARY = f"""
SELECT count(*) AS total, count(*) FILTER (valid) AS passed, if(total = 0, 0, passed / total) AS pass_rate,
    pass_rate >= 0.995 AS ok,
    count(*) FILTER (coalesce(company_name, '') = '') AS name_errors,
    count(*) FILTER (list_contains(errors, 'invalid corporate_number: ' || corporate_number)) AS number_errors,
    count(*) FILTER (list_contains(errors, 'invalid postal_code: ' || postal_code)) AS postal_errors,
    count(*) FILTER (employee_count < 0) AS headcount_errors
FROM {VALIDATED_RECORDS}
"""


def _extract_non_empty_field(field: str) -> str:
    empty_values = """('null', 'false', '0', '0.0', '""', '[]', '{}')"""
    return f"CASE WHEN (doc -> '$.{field}')::VARCHAR NOT IN {empty_values} THEN doc ->> '$.{field}' END AS {field}"


VALIDATE_RAW_LINES = f"""
WITH lines AS (SELECT line_id, {x.json_object("raw_line")} AS doc FROM registry_lines),
members AS (
    SELECT *, {_extract_non_empty_field("company_name")}, {_extract_non_empty_field("corporate_number")}, {_extract_non_empty_field("postal_code")},
        NOT regexp_full_match((doc -> '$.employee_count')::VARCHAR, '[0-9]+|null') AS bad_headcount
    FROM lines)
SELECT line_id, if(doc IS NULL, ['malformed line'], {x.record_errors("bad_headcount")}) AS errors,
    len(errors) = 0 AS passed
FROM members
"""

SILVER_QUALITY_GATE = f"""
SELECT source, {x.utc_date("ingested_at")} AS dt, count(*) AS total, count(*) FILTER (valid) AS passed,
    passed / total AS pass_rate, if(pass_rate >= 0.995, 'published', 'quarantined') AS outcome,
    if(pass_rate >= 0.995, passed, 0) AS published_rows, total - published_rows AS quarantined_rows
FROM {VALIDATED_RECORDS} GROUP BY source, dt
"""

REPLAY_QUARANTINE = f"""
WITH checked AS {VALIDATED_RECORDS},
held AS (
    SELECT *, {x.folded_digits("corporate_number")} AS number, {x.folded_digits("postal_code")} AS postal
    FROM checked WHERE NOT valid),
corrected AS (
    SELECT record_id, company_name, ingested_at, if(length(number) = 13, number, corporate_number) AS corporate_number,
        if(length(postal) = 7, postal[1:3] || '-' || postal[4:7], postal_code) AS postal_code,
        if(employee_count < 0, NULL, employee_count) AS employee_count
    FROM held),
rechecked AS (SELECT *, {x.record_errors()} AS errors FROM corrected)
SELECT record_id, corporate_number, postal_code, employee_count, errors,
    CASE WHEN len(errors) > 0 THEN 'still_invalid'
        WHEN EXISTS (SELECT 1 FROM checked p WHERE p.valid AND p.corporate_number = nullif(r.corporate_number, '')
            AND p.ingested_at > r.ingested_at) THEN 'skipped'
        ELSE 'recovered' END AS status
FROM rechecked r
"""

LANGUAGE_PROFILE = f"""
WITH counted AS (
    SELECT record_id, coalesce(business_description, '') AS text,
        len(regexp_extract_all(text, '{x.JAPANESE}')) AS japanese, len(regexp_extract_all(text, '{x.LATIN}')) AS latin
    FROM {x.RECORDS})
SELECT record_id, length(text)::INTEGER AS text_length,
    {x.round_double("japanese / greatest(japanese + latin, 1)", 3)} AS japanese_ratio, japanese > 0 AS has_japanese,
    {x.is_garbled("text")} AS is_mojibake_suspect, {x.primary_script("text")} AS detected_primary
FROM counted
"""

DISPLAYABLE_SUMMARIES = f"""
SELECT company_id, summary_text, {x.primary_script("summary_text")} AS detected_primary FROM ai_summaries
WHERE detected_primary IN ('japanese', 'latin') AND NOT {x.is_garbled("summary_text")}
"""

LANGUAGE_GATE = f"""
SELECT origin, text_id,
    if(script = 'empty', ['empty content'],
        if(garbled, ['mojibake / encoding corruption suspected'], [])
        || if(script = 'japanese', [], ['no Japanese characters found (primary=' || script || ')'])) AS errors,
    CASE WHEN script = 'empty' THEN 'drop' WHEN garbled THEN 'quarantine_encoding'
        WHEN script <> 'japanese' THEN 'quarantine_language' ELSE 'publish' END AS route
FROM {_TEXTS}
"""

REPAIR_MOJIBAKE = rf"""
WITH as_bytes AS (
    SELECT origin, text_id, CASE WHEN NOT regexp_matches(text, '[^\x00-\xFF]')
        THEN unhex(array_to_string([printf('%02x', unicode(c)) FOR c IN regexp_extract_all(text, '(?s).')], ''))
        END AS bytes
    FROM {_TEXTS} WHERE garbled AND origin <> 'summary'),
decoded AS (SELECT *, try(decode(bytes)) AS text FROM as_bytes),
judged AS (SELECT *, regexp_matches(text, '{x.JAPANESE}') AND NOT {x.is_garbled("text")} AS sound FROM decoded)
SELECT origin, text_id, if(sound, 'repaired', 'recrawl') AS status, if(sound, text, NULL) AS repaired_text FROM judged
"""
