"""DuckDB reference queries for ``plans.crm``, excluding delivery with retry jitter."""

from firmlake.plans import expressions_sql as x
from firmlake.plans.companies_sql import (
    COMPANY_TRIGRAMS,
    GOLD_CHANGE_FEED,
    REACHABLE_CONTACTS,
    CDC_COLUMNS,
)
from firmlake.plans.intent_sql import SCORED_COMPANIES

MATCHED_LEADS = f"""(
WITH typed AS MATERIALIZED (
    SELECT *, {x.folded_digits("corporate_number")} AS number, {x.name_key("company_name")} AS key
    FROM {x.EVENTS} WHERE object_type = 'lead'),
leads AS MATERIALIZED (SELECT *, {x.trigrams("key")} AS grams FROM typed),
named AS MATERIALIZED {COMPANY_TRIGRAMS},
candidates AS (
    SELECT event_id, 'number' AS match_type, company_id, 1::DOUBLE AS similarity
    FROM leads JOIN companies ON companies.corporate_number = number AND length(number) = 13
    UNION ALL
    SELECT event_id, 'name', company_id, {x.similarity("leads.grams", "named.grams")} AS similarity
    FROM leads JOIN named USING (prefecture_code) WHERE leads.key IS NOT NULL AND similarity >= 0.5)
SELECT event_id, tenant_id, object_id AS lead_id, occurred_at, website_url,
    coalesce(match_type, 'none') AS match_type, company_id, similarity
FROM leads LEFT JOIN candidates USING (event_id)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY match_type <> 'number', similarity DESC, company_id) = 1
)"""

CURRENT_LEADS = f"""(
SELECT * FROM {MATCHED_LEADS}
QUALIFY row_number() OVER (PARTITION BY tenant_id, lead_id ORDER BY occurred_at DESC, event_id DESC) = 1
)"""

ACCOUNTS = """(
SELECT 'salesforce' AS crm, salesforce_account_id AS account_id, company_id, company_name FROM companies
UNION ALL SELECT 'hubspot', hubspot_company_id, company_id, company_name FROM companies
)"""


def _host(url: str) -> str:
    without_scheme = f"regexp_replace(lower({x.strip(url)}), '^https?://', '')"
    return rf"regexp_replace(regexp_replace({without_scheme}, '(?s)[/?#:].*', ''), '^www\.', '')"


MATCH_LEADS = (
    f"SELECT event_id, match_type, company_id, similarity FROM {MATCHED_LEADS}"
)

ENRICH_LEADS = f"""
WITH enriched AS (
    SELECT tenant_id, lead_id, company_id, match_type = 'name' AS needs_review, company_name, corporate_number,
        industry_code, employee_count, {x.size_segment("employee_count")} AS size_segment, composite_score
    FROM {CURRENT_LEADS} JOIN {SCORED_COMPANIES} USING (company_id))
SELECT *, to_json(struct_pack(company_id, company_name, corporate_number, industry_code, employee_count,
    size_segment, composite_score))::VARCHAR AS payload
FROM enriched
"""

ON_DEMAND_CRAWL_QUEUE = f"""
WITH demand AS (
    SELECT {_host("website_url")} AS host, count(*) AS requests, count(DISTINCT tenant_id) AS tenants,
        min(occurred_at) AS first_requested_at
    FROM {MATCHED_LEADS} WHERE match_type = 'none' AND host <> '' GROUP BY host),
visits AS (SELECT {_host("url")} AS host, max(fetched_at) AS last_fetched_at FROM crawl_pages GROUP BY host)
SELECT * FROM demand LEFT JOIN visits USING (host)
"""

CRM_ID_LOOKUP = f"""
SELECT tenant_id, crm, account_id, count(company_id) AS matches, min(company_id) AS company_id,
    first(company_name ORDER BY company_id) AS company_name
FROM (SELECT DISTINCT tenant_id, crm, account_id FROM crm_events WHERE account_id <> '')
LEFT JOIN {ACCOUNTS} USING (crm, account_id) GROUP BY tenant_id, crm, account_id
"""

SILVER_CONTACTS = f"SELECT * FROM {REACHABLE_CONTACTS}"

_CHANGED_MEMBERS = ", ".join(
    f"""if('{name}' IN changed_fields, '"{name}":' || coalesce(to_json({name}), 'null'), NULL)"""
    for name in CDC_COLUMNS
)
CRM_ACCOUNT_REFRESH = f"""
SELECT tenant_id, crm, account_id, company_id, changed_fields, if(matches = 1, 'push', 'review') AS action,
    if(matches = 1, '{{' || concat_ws(',', '"company_id":' || to_json(company_id), {_CHANGED_MEMBERS}) || '}}', NULL)
        AS payload,
    matches = 1 AS delivered
FROM (SELECT * EXCLUDE (company_name) FROM ({CRM_ID_LOOKUP})) JOIN ({GOLD_CHANGE_FEED}) USING (company_id)
WHERE change_type = 'update'
"""

REPLAY_DEAD_LETTERS = f"""
SELECT event_id, tenant_id, if(refusals < 10, 'delivered', 'dead_letter') AS status,
    least(refusals + 1, 10)::INTEGER AS total_attempts, if(refusals < 10, NULL, 'receiver busy') AS error
FROM (SELECT *, (event_id % 50 + 50) % 50 - 38 AS refusals FROM {x.EVENTS}) WHERE refusals >= 5
"""
