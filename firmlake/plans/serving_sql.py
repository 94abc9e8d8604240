"""DuckDB SQL equivalents of the plans in ``plans.serving``."""

from firmlake.plans import expressions_sql as x
from firmlake.plans.ingestion_sql import INGEST_GOVERNMENT_MASTER

CONFORMED_REGISTER = f"""
SELECT {x.stable_uuid("corporate_number")} AS company_id, corporate_number, company_name,
    NULL::VARCHAR AS prefecture_code, address, postal_code, industry_code, employee_count, capital_amount,
    NULL::VARCHAR AS listing_status, NULL::DATE AS founded_date, NULL::VARCHAR AS website_url,
    NULL::VARCHAR AS salesforce_account_id, NULL::VARCHAR AS hubspot_company_id, {x.RUN_TIME} AS created_at,
    coalesce(line.updated_at, {x.RUN_TIME}) AS updated_at, NULL::VARCHAR AS company_name_normalized
FROM ({INGEST_GOVERNMENT_MASTER}) line WHERE company_name <> '' AND regexp_full_match(corporate_number, '[0-9]{{13}}')
QUALIFY row_number() OVER (PARTITION BY corporate_number ORDER BY line.updated_at DESC NULLS LAST, line_id DESC) = 1
"""

_SHARED_MAX_LENGTHS = {
    "corporate_number": 13,
    "company_name": 500,
    "prefecture_code": 2,
    "postal_code": 8,
    "industry_code": 10,
    "website_url": 500,
}
_MASTER_MAX_LENGTHS = {
    **_SHARED_MAX_LENGTHS,
    "listing_status": 20,
    "salesforce_account_id": 18,
    "hubspot_company_id": 50,
}


def _build_column_violations_query(
    table: str, row_id: str, max_lengths: dict[str, int], *required_columns: str
) -> str:
    select_prefix = f"SELECT '{table}' AS table_name, {row_id}::VARCHAR AS row_id"
    length_checks = [
        f"{select_prefix}, '{column}' AS column_name, 'too_long' AS violation, length({column})::INTEGER AS value_length "
        f"FROM {table} WHERE length({column}) > {max_length}"
        for column, max_length in max_lengths.items()
    ]
    null_checks = [
        f"{select_prefix}, '{column}', 'null', NULL FROM {table} WHERE {column} IS NULL"
        for column in required_columns
    ]
    return "\nUNION ".join(length_checks + null_checks)


def _build_duplicate_keys_query(table: str, key: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS row_count, count(DISTINCT t) AS distinct_rows
    FROM {table} t WHERE key_value IS NOT NULL GROUP BY key_value HAVING count(*) > 1"""


_ACTIVITY_MAX_LENGTHS = {"activity_type": 50, "source_url": 1000}

COLUMN_VIOLATIONS = "\nUNION ".join(
    [
        _build_column_violations_query("companies", "company_id", _MASTER_MAX_LENGTHS),
        _build_column_violations_query(
            "company_records", "record_id", _SHARED_MAX_LENGTHS, "company_name"
        ),
        _build_column_violations_query(
            "activities",
            "activity_id",
            _ACTIVITY_MAX_LENGTHS,
            "company_id",
            "activity_type",
            "activity_date",
        ),
        _build_column_violations_query(
            "ai_summaries", "company_id", {"source_hash": 64, "model_version": 20}
        ),
    ]
)

KEY_VIOLATIONS = "\nUNION ALL ".join(
    [
        _build_duplicate_keys_query("companies", "corporate_number"),
        _build_duplicate_keys_query("company_records", "corporate_number"),
        _build_duplicate_keys_query("activities", "activity_id"),
        _build_duplicate_keys_query("headcounts", "company_id || '|' || observed_on"),
    ]
)

ORPHAN_ROWS = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS table_name, company_id, count(*) AS row_count
    FROM {table} ANTI JOIN companies USING (company_id) WHERE company_id IS NOT NULL GROUP BY company_id"""
    for table in ("activities", "headcounts", "contacts", "ai_summaries")
)

PUBLISH_SERVING_STORE = f"""
WITH violations AS ({COLUMN_VIOLATIONS}),
served AS (
    SELECT company_id FROM companies
    WHERE company_id NOT IN (SELECT row_id FROM violations WHERE table_name = 'companies')
    QUALIFY corporate_number IS NULL OR company_id = min(company_id) OVER (PARTITION BY corporate_number)),
offers AS (
    SELECT 'companies' AS table_name, company_id AS row_id, company_id, true AS sound FROM companies
    UNION SELECT 'activities', activity_id, company_id, coalesce(json_valid(raw_payload), true) FROM activities
    UNION SELECT 'ai_summaries', company_id, company_id, true FROM ai_summaries),
accepted AS (
    SELECT table_name, row_id FROM offers SEMI JOIN served USING (company_id)
    ANTI JOIN violations USING (table_name, row_id) WHERE sound)
SELECT table_name, count(offers.row_id) AS offered, count(accepted.row_id) AS loaded, offered - loaded AS rejected
FROM (VALUES ('companies'), ('activities'), ('ai_summaries')) AS served_tables(table_name)
LEFT JOIN offers USING (table_name) LEFT JOIN accepted USING (table_name, row_id) GROUP BY table_name
"""
