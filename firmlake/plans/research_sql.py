"""DuckDB SQL equivalents of the plans in ``plans.research`` that do not require a model."""

from firmlake.plans import expressions_sql as x
from firmlake.plans.companies_sql import GOLD_DIMENSIONAL_MODEL
from firmlake.plans.intent_sql import DAILY_INTENT_SCORES
from firmlake.plans.signals_sql import (
    EMPLOYEE_GROWTH,
    EMPLOYEE_TREND,
    ORDER_BY_LATEST,
    SILVER_ACTIVITIES,
)

COMPANY_DOSSIER = f"""
WITH past AS (
    SELECT *, regexp_matches(title, '{x.JAPANESE}') AND NOT {x.is_garbled("title")} AS publishable
    FROM {x.ACTIVITIES} WHERE activity_date < {x.RUN_TIME} AND activity_type IN {x.KNOWN_TYPES}),
signals AS (
    SELECT company_id, company_name, count(*) FILTER (activity_type = 'job_posting') AS job_postings,
        count(*) FILTER (activity_type = 'news') AS news_items,
        count(*) FILTER (activity_type = 'funding') AS funding_events,
        count(*) FILTER (activity_type = 'ir_filing') AS ir_filings, max(activity_date) AS last_activity_at,
        coalesce((list(title {ORDER_BY_LATEST}) FILTER (activity_type = 'news' AND publishable))[1:3], []) AS headlines
    FROM companies LEFT JOIN past USING (company_id) GROUP BY company_id, company_name)
SELECT signals.*, employee_growth_rate, if(expires_at <= {x.RUN_TIME}, NULL, summary_text) AS summary_text
FROM signals JOIN ({EMPLOYEE_GROWTH}) USING (company_id) LEFT JOIN ai_summaries USING (company_id)
"""

STALE_SUMMARIES = f"""
WITH counted AS (
    SELECT company_id, company_name, count(DISTINCT activity_id) AS activity_count
    FROM companies LEFT JOIN activities USING (company_id) GROUP BY ALL)
SELECT company_id, CASE WHEN summary_text IS NULL THEN 'missing' WHEN expires_at <= {x.RUN_TIME} THEN 'expired'
        WHEN source_hash IS DISTINCT FROM sha256(company_name || '|' || activity_count) THEN 'changed' END AS reason,
    activity_count, generated_at
FROM counted LEFT JOIN ai_summaries USING (company_id) WHERE reason IS NOT NULL
"""

SIMILAR_VECTORS = """
WITH usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(embedding) = 64 AND len([e FOR e IN embedding IF isfinite(e)]) = 64
        AND len([e FOR e IN embedding IF e <> 0]) > 0),
elements AS (
    SELECT label, position, avg(vector[position]) AS mean
    FROM usable, generate_series(1, 64) AS positions(position) WHERE label IS NOT NULL GROUP BY ALL),
means AS (SELECT label, list(mean ORDER BY position) AS vector FROM elements GROUP BY label HAVING bool_or(mean <> 0)),
compared AS (
    SELECT means.label AS query_label, vec_id, list_cosine_similarity(means.vector, usable.vector) AS cosine
    FROM means, usable)
SELECT query_label,
    (row_number() OVER (PARTITION BY query_label ORDER BY cosine DESC, vec_id))::INTEGER AS neighbour_rank,
    vec_id, cosine
FROM compared QUALIFY neighbour_rank <= 10
"""

# Equivalent to ``ai_feature_generation``, excluding the generated summary text.
FEATURES_FROM_CLEAN_TABLES = f"""
WITH master AS MATERIALIZED ({GOLD_DIMENSIONAL_MODEL}),
accepted AS MATERIALIZED (SELECT * FROM ({SILVER_ACTIVITIES}) WHERE reject_reason IS NULL),
trend AS MATERIALIZED (SELECT company_id, month_start AS observed_on, employee_count FROM ({EMPLOYEE_TREND}))
SELECT * FROM (
    WITH companies AS (FROM master), headcounts AS (FROM trend),
    activities AS MATERIALIZED (FROM accepted WHERE regexp_matches(title, '{x.JAPANESE}') AND NOT {x.is_garbled("title")})
    SELECT action, row_key, c.company_id, company_name,
        (SELECT count(*) FROM activities a WHERE a.company_id = c.company_id) AS fact_count,
        scores.* EXCLUDE (company_id),
        if(reason IS NULL, source_hash, sha256(company_name || '|' || activity_count)) AS source_hash,
        if(reason IS NULL, stored.generated_at, {x.RUN_TIME}) AS generated_at
    FROM companies c JOIN ({DAILY_INTENT_SCORES}) scores USING (company_id)
    LEFT JOIN ({STALE_SUMMARIES}) USING (company_id) LEFT JOIN ai_summaries stored USING (company_id))
"""
