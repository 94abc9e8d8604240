"""DuckDB SQL equivalents of ``plans.streams``, computing each stream's final result as one batch over all rows."""

from firmlake.plans import expressions_sql as x
from firmlake.plans.companies_sql import GOLD_DIMENSIONAL_MODEL, GROUPED_RECORDS
from firmlake.plans.crm_sql import CURRENT_LEADS
from firmlake.plans.intent_sql import DAILY_INTENT_SCORES
from firmlake.plans.quality_sql import VALIDATED_RECORDS
from firmlake.plans.signals_sql import LATEST_PER_TYPE

STREAM_WEBHOOK_LANDING = f"""
SELECT event_id, {x.utc_date("received_at")} AS dt, tenant_id, crm, object_type, object_id, occurred_at, received_at,
    company_name, stage, amount_jpy
FROM {x.EVENTS}
"""

CRM_ENRICHMENT_SYNC = f"""
SELECT tenant_id, lead_id, event_id, match_type, company_id,
    CASE match_type WHEN 'number' THEN 'push' WHEN 'name' THEN 'review' ELSE 'crawl' END AS action,
    company_name, corporate_number, industry_code, employee_count
FROM {CURRENT_LEADS} LEFT JOIN companies USING (company_id)
"""

STREAM_OPT_OUTS = f"""
SELECT contact_id, request_id, requested_at,
    CASE WHEN r.email = c.email AND r.phone = c.phone THEN 'both' WHEN r.email = c.email THEN 'email'
        ELSE 'phone' END AS matched_on
FROM {x.with_address_keys("contacts")} c
JOIN {x.with_address_keys("opt_outs")} r ON r.email = c.email OR r.phone = c.phone
QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY requested_at, request_id) = 1
"""

STREAM_ENTITY_RESOLUTION = f"""
SELECT record_id, corporate_number, company_name, prefecture_code, employee_count, updated_at, first_ingested_at
FROM {GROUPED_RECORDS} WHERE record_id = survivor_id
"""

ACTIVITY_SIGNAL_DETECTION = f"""
SELECT company_id, activity_type, activity_id, activity_date, title, activity_date >= {x.FRESH_FROM} AS is_delta,
    if(is_delta, 1, coalesce(signal_strength, 0)) AS signal_strength
FROM {LATEST_PER_TYPE} WHERE company_id IS NOT NULL AND activity_type IS NOT NULL AND activity_date IS NOT NULL
"""

STREAM_INTENT_SCORES = f"SELECT * EXCLUDE (model_version) FROM ({DAILY_INTENT_SCORES})"

STREAM_SIGNAL_COUNTS = f"""
SELECT {x.period_start("activity_date", 15)} AS window_start, activity_type, count(*) AS signals,
    count(*) FILTER ({x.elapsed("activity_date", "created_at", 60)} >= 15) AS late_signals
FROM {x.ACTIVITIES} WHERE activity_type IS NOT NULL AND activity_date IS NOT NULL GROUP BY window_start, activity_type
"""

STREAM_QUALITY_MONITOR = f"""
SELECT source, {x.period_start("ingested_at", 60)} AS hour_start, count(*) AS total, count(*) FILTER (valid) AS passed,
    passed / total AS pass_rate, pass_rate < 0.995 AS breached
FROM {VALIDATED_RECORDS} GROUP BY source, hour_start
"""

REMATCH_QUEUED_LEADS = f"""
WITH master AS MATERIALIZED (
    SELECT *, (action = 'inserted')::INTEGER || row_key AS precedence FROM ({GOLD_DIMENSIONAL_MODEL})),
again AS (
    WITH companies AS (SELECT * REPLACE (precedence AS company_id) FROM master)
    SELECT event_id, match_type, similarity, company_id AS precedence FROM {CURRENT_LEADS})
SELECT tenant_id, lead_id, event_id, queued.action AS previous_action,
    CASE again.match_type WHEN 'number' THEN 'push' WHEN 'name' THEN 'review' ELSE 'crawl' END AS action,
    again.match_type, similarity, master.action AS company_action, row_key, master.company_id, master.company_name
FROM ({CRM_ENRICHMENT_SYNC}) queued JOIN again USING (event_id) LEFT JOIN master USING (precedence)
WHERE queued.action <> 'push'
"""
