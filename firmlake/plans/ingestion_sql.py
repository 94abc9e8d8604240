"""DuckDB reference queries for ``plans.ingestion``, excluding plans that require an HTML parser."""

from firmlake.plans import expressions_sql as x

INGEST_GOVERNMENT_MASTER = rf"""
WITH lines AS (SELECT *, {x.json_object("raw_line")} AS doc FROM registry_lines)
SELECT line_id, {x.utc_date("landed_at")} AS dt, if(doc IS NULL, 'malformed', 'parsed') AS status,
    {x.json_member("doc", "corporate_number", "string", "integer")} AS corporate_number,
    {x.json_member("doc", "company_name", "string", "integer")} AS company_name,
    {x.json_member("doc", "address", "string", "integer")} AS address,
    {x.json_member("doc", "postal_code", "string", "integer")} AS postal_code,
    {x.json_member("doc", "industry_code", "string", "integer")} AS industry_code,
    try_cast({x.json_member("doc", "employee_count", "integer")} AS INTEGER) AS employee_count,
    try_cast({x.json_member("doc", "capital_amount", "integer")} AS BIGINT) AS capital_amount,
    CASE WHEN regexp_full_match(doc ->> '$.updated_at', '\d{{4}}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
        THEN try_cast(doc ->> '$.updated_at' AS TIMESTAMPTZ) END AS updated_at
FROM lines
"""

SEED_FRONTIER = f"""
WITH pieces AS (SELECT run_id, started_at, unnest(string_split(start_urls, ',')) AS piece FROM crawl_runs)
SELECT {x.strip("piece")} AS url, count(*) AS mentions, count(DISTINCT run_id) AS runs,
    min(started_at) AS first_started_at, max(started_at) AS last_started_at
FROM pieces WHERE url <> '' GROUP BY url
"""

PAGE_CHANGES = """
WITH fetches AS (
    SELECT *, body <> lag(body) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS changed
    FROM (SELECT DISTINCT * FROM crawl_pages))
SELECT url, count(*) AS fetches, count(DISTINCT body) AS versions, count(*) FILTER (changed) AS changes,
    last(sha256(body) ORDER BY fetched_at, fetch_id) AS latest_hash, max(fetched_at) AS last_fetched_at,
    max(fetched_at) FILTER (changed) AS last_changed_at
FROM fetches GROUP BY url
"""
