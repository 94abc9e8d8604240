"""DuckDB SQL equivalents of the exact (non-approximate) plans in ``plans.monitoring``."""

from firmlake.plans import expressions_sql as x
from firmlake.plans.crm_sql import MATCHED_LEADS

_ACTIVITY_DELAYS = f"(SELECT *, {x.elapsed('activity_date', 'created_at', 60)} AS delay FROM {x.ACTIVITIES} WHERE delay >= 0)"
_TEXT_FIELDS = "corporate_number company_name address postal_code industry_code listing_status website_url".split()

DATA_QUALITY_MONITORING = f"""
WITH measured(metric, value, target, higher_is_better) AS (
    SELECT 'completeness', count(*) FILTER (company_name <> '' AND prefecture_code <> '' AND address <> '')
        / nullif(count(*), 0), 0.995e0, true FROM companies
    UNION ALL SELECT 'freshness_minutes', {x.percentile("delay", 95)}, 60, false FROM {_ACTIVITY_DELAYS}
    UNION ALL SELECT 'match_rate', count(company_id) / nullif(count(*), 0), 0.98e0, true FROM {MATCHED_LEADS}
    UNION ALL SELECT 'crm_latency_minutes', {x.percentile(x.elapsed("occurred_at", "enriched_at", 60), 95)}, 5, false
        FROM {x.EVENTS} WHERE object_type = 'lead' AND enriched_at >= occurred_at
    UNION ALL SELECT 'duplicate_rate',
        (count(*) - count(DISTINCT [{x.normalized_name("company_name")}, prefecture_code])) / nullif(count(*), 0),
        0.001e0, false FROM companies)
SELECT metric, value, target, coalesce(if(higher_is_better, value >= target, value < target), false) AS met
FROM measured
"""

ACTIVITY_FRESHNESS = f"""
SELECT {x.utc_date("created_at")} AS dt, activity_type, count(*) AS activity_count,
    count(*) FILTER (delay >= 60) AS late_count, {x.percentile("delay", 50)} AS p50_minutes,
    {x.percentile("delay", 95)} AS p95_minutes, p95_minutes < 60 AS met
FROM {_ACTIVITY_DELAYS} WHERE activity_type IN {x.KNOWN_TYPES} GROUP BY dt, activity_type
"""

CRM_SYNC_REPORT = f"""
WITH leads AS (
    SELECT tenant_id, if(enriched_at >= occurred_at, {x.elapsed("occurred_at", "enriched_at", 1)}, NULL) AS latency
    FROM {x.EVENTS} WHERE object_type = 'lead')
SELECT tenant_id, count(*) AS lead_events, count(*) FILTER (latency < 300) AS on_time,
    count(*) FILTER (latency >= 300) AS late, count(*) FILTER (latency IS NULL) AS unanswered,
    on_time / lead_events AS on_time_rate, {x.percentile("latency", 95)} AS p95_seconds
FROM leads GROUP BY tenant_id
"""

MASTER_COMPLETENESS = "\nUNION ALL ".join(
    f"""SELECT coalesce(nullif(prefecture_code, ''), 'unknown') AS prefecture_code, '{field}' AS field_name,
        count(*) AS company_count, count(nullif({field}::VARCHAR, '')) AS filled, filled / company_count AS fill_rate,
        fill_rate >= 0.995 AS met
    FROM companies GROUP BY 1"""
    for field in (*_TEXT_FIELDS, "employee_count", "capital_amount", "founded_date")
)

FEED_VOLUME_REPORT = f"""
WITH intake AS (
    SELECT 'crawl' AS feed, {x.utc_date("fetched_at")} AS dt, body AS content FROM crawl_pages
    UNION ALL SELECT 'registry', {x.utc_date("landed_at")}, encode(raw_line) FROM registry_lines
    UNION ALL SELECT 'activities', {x.utc_date("created_at")}, encode(coalesce(raw_payload, '')) FROM activities),
contents AS (SELECT feed, dt, octet_length(content) AS size, count(*) AS copies FROM intake GROUP BY feed, dt, content),
days AS (
    SELECT feed, dt, sum(copies)::BIGINT AS row_count, sum(size * copies)::BIGINT AS content_bytes,
        (sum(size * copies) - sum(size))::BIGINT AS repeated_bytes
    FROM contents GROUP BY feed, dt)
SELECT *, content_bytes / nullif(sum(content_bytes) OVER (PARTITION BY dt), 0) AS day_share FROM days
"""
