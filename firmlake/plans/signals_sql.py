"""DuckDB SQL equivalents of the plans in ``plans.signals``."""

from firmlake.plans import expressions_sql as x

ORDER_BY_LATEST = "ORDER BY activity_date DESC NULLS LAST, activity_id DESC"
LATEST_PER_TYPE = f"""(
SELECT * FROM activities QUALIFY row_number() OVER (PARTITION BY company_id, activity_type {ORDER_BY_LATEST}) = 1
)"""


def headcount_as_of(company_id_expr: str, date_expr: str) -> str:
    """Build a subquery for a company's latest non-negative headcount on or before a date."""
    return f"""(SELECT first(h.employee_count ORDER BY h.observed_on DESC, h.employee_count DESC) FROM headcounts h
        WHERE h.company_id = {company_id_expr} AND h.observed_on <= {date_expr} AND h.employee_count >= 0)"""


SILVER_ACTIVITIES = f"""
WITH tidied AS (
    SELECT * REPLACE (lower({x.strip("activity_type")}) AS activity_type,
        nullif({x.strip(x.nfkc("title"))}, '') AS title, coalesce(signal_strength, 0) AS signal_strength)
    FROM {x.ACTIVITIES})
SELECT activity_id, company_id, activity_type, activity_date, title, signal_strength, {x.utc_date("created_at")} AS dt,
    CASE WHEN company_id IS NULL OR activity_type IS NULL OR activity_date IS NULL THEN 'missing_field'
        WHEN activity_type NOT IN {x.KNOWN_TYPES} THEN 'unknown_type'
        WHEN company_id NOT IN (SELECT company_id FROM companies) THEN 'unknown_company'
        WHEN length(source_url) > 1000 THEN 'url_too_long'
        WHEN signal_strength NOT BETWEEN 0 AND 1 THEN 'bad_strength'
        WHEN NOT json_valid(raw_payload) THEN 'bad_payload' END AS reject_reason
FROM tidied
"""

ACTIVITY_DELTA_DETECTION = f"""
SELECT * REPLACE (nullif(activity_type, '') AS activity_type, 1::DOUBLE AS signal_strength)
FROM {LATEST_PER_TYPE} WHERE activity_date >= {x.FRESH_FROM}
"""

DELTA_COUNTS = f"""
SELECT activity_type, count(*) AS deltas FROM {LATEST_PER_TYPE} WHERE activity_date >= {x.FRESH_FROM}
GROUP BY activity_type
"""

LATEST_ACTIVITY = f"""
SELECT activity_id, company_id, activity_type, activity_date, title, signal_strength FROM {LATEST_PER_TYPE}
"""

COMPANY_TIMELINE = f"""
SELECT company_id, (row_number() OVER (PARTITION BY company_id {ORDER_BY_LATEST}))::INTEGER AS timeline_position,
    activity_id, activity_type, activity_date, title
FROM {x.ACTIVITIES} WHERE company_id IS NOT NULL AND activity_date IS NOT NULL AND activity_type IN {x.KNOWN_TYPES}
QUALIFY timeline_position <= 10
"""

HIRING_RESUMED_ALERTS = f"""
WITH postings AS (
    SELECT activity_id, company_id, company_name, activity_date AS resumed_at,
        lag(activity_date) OVER (PARTITION BY company_id ORDER BY activity_date, activity_id) AS previous_posting_at
    FROM {x.ACTIVITIES} JOIN companies USING (company_id)
    WHERE activity_type = 'job_posting' AND activity_date IS NOT NULL)
SELECT *, floor({x.elapsed("previous_posting_at", "resumed_at", 86400)})::INTEGER AS pause_days
FROM postings WHERE pause_days >= 60
"""

HIRING_DEMAND = f"""
WITH postings AS (
    SELECT *, {x.json_object("raw_payload")} AS doc FROM {x.ACTIVITIES}
    WHERE activity_type = 'job_posting' AND activity_date IS NOT NULL),
offers AS (
    SELECT company_id, date_trunc('month', {x.utc_date("activity_date")})::DATE AS month_start,
        coalesce({x.json_member("doc", "role", "string")}, 'unknown') AS role,
        greatest(try_cast({x.json_member("doc", "openings", "integer")} AS INTEGER), 1) AS places,
        try_cast({x.json_member("doc", "salary_jpy.min", "integer")} AS BIGINT) AS low,
        try_cast({x.json_member("doc", "salary_jpy.max", "integer")} AS BIGINT) AS high
    FROM postings)
SELECT month_start, role, count(*) AS postings, count(DISTINCT company_id) AS companies,
    sum(places)::BIGINT AS openings,
    avg(low / 2 + high / 2) FILTER (low > 0 AND high BETWEEN low AND 1000000000000000) AS mean_salary_jpy
FROM offers GROUP BY month_start, role
"""

FUNDING_HISTORY = f"""
WITH fundings AS (
    SELECT *, {x.json_object("raw_payload")} AS doc FROM {x.ACTIVITIES}
    WHERE activity_type = 'funding' AND company_id IS NOT NULL),
members AS (
    SELECT *, try_cast({x.json_member("doc", "amount_jpy", "integer")} AS BIGINT) AS amount,
        amount BETWEEN 0 AND 1000000000000000 AS disclosed,
        [(item ->> '$') FOR item IN json_extract(doc, '$.investors[*]') IF json_type(item) = 'VARCHAR'] AS names
    FROM fundings)
SELECT company_id, count(*) AS rounds, count(*) FILTER (disclosed) AS disclosed_rounds,
    coalesce(sum(amount) FILTER (disclosed), 0)::BIGINT AS total_jpy,
    list_sort(list_distinct(flatten(list(coalesce(names, []))))) AS investors,
    first({x.json_member("doc", "round", "string")} {ORDER_BY_LATEST}) AS latest_round
FROM members GROUP BY company_id
"""

EMPLOYEE_TREND = """
WITH months AS (
    SELECT company_id, date_trunc('month', observed_on)::DATE AS month_start,
        last(employee_count ORDER BY observed_on, employee_count) AS employee_count
    FROM headcounts SEMI JOIN companies USING (company_id) WHERE employee_count >= 0 GROUP BY ALL)
SELECT *, lag(month_start) OVER history AS previous_month,
    employee_count - lag(employee_count) OVER history AS headcount_change,
    headcount_change / nullif(lag(employee_count) OVER history, 0) AS growth_rate
FROM months WINDOW history AS (PARTITION BY company_id ORDER BY month_start)
"""

EMPLOYEE_GROWTH = f"""
SELECT *, coalesce((current_count - prior_count) / nullif(prior_count, 0), 0) AS employee_growth_rate FROM (
    SELECT company_id, {headcount_as_of("c.company_id", x.SCORE_DATE)} AS current_count,
        {headcount_as_of("c.company_id", f"{x.SCORE_DATE} - 365")} AS prior_count
    FROM companies c)
"""
