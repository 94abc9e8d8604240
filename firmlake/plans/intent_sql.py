"""DuckDB SQL equivalents of the plans in ``plans.intent``."""

from firmlake.plans import expressions_sql as x
from firmlake.plans.signals_sql import ORDER_BY_LATEST, headcount_as_of


def add_features(company_days: str, as_known: bool = False) -> str:
    """Return SQL that adds the five intent features to a relation with ``company_id`` and ``day`` columns."""
    arrival_filter = f"AND {x.utc_date('a.created_at')} <= p.day" if as_known else ""

    def count_activities(
        activity_type: str, min_age_days: int, max_age_days: int
    ) -> str:
        return f"""(SELECT count(DISTINCT a.activity_id) FROM activities a
            WHERE a.company_id = p.company_id AND a.activity_type = '{activity_type}' {arrival_filter}
                AND p.day - {x.utc_date("a.activity_date")} BETWEEN {min_age_days} AND {max_age_days})"""

    return f"""(
    SELECT *, coalesce((current_count - prior_count) / nullif(prior_count, 0), 0) AS employee_growth_rate FROM (
        SELECT p.*, {count_activities("job_posting", 0, 29)} AS job_postings_30d,
            {count_activities("job_posting", 30, 59)} AS job_postings_prev_30d, {count_activities("funding", 0, 89)} AS funding_events_90d,
            {count_activities("news", 0, 29)} AS news_mentions_30d, {headcount_as_of("p.company_id", "p.day")} AS current_count,
            {headcount_as_of("p.company_id", "p.day - 365")} AS prior_count
        FROM {company_days} p))"""


def add_scores(
    features: str, weights: tuple[float, ...] = (0.35, 0.30, 0.25, 0.10)
) -> str:
    """Return SQL that adds the component and composite scores to a relation with the five intent features."""
    components = ("hiring", "growth", "funding", "news")
    weighted_sum = " + ".join(
        f"{weight}e0 * {component}" for weight, component in zip(weights, components)
    )
    return f"""(
    SELECT *, {", ".join(f"{x.round_double(component)} AS {component}_intent" for component in components)},
        {x.round_double(weighted_sum)} AS composite_score
    FROM (
        SELECT *, least(1, if(job_postings_prev_30d = 0, least(job_postings_30d, 1),
                job_postings_30d / job_postings_prev_30d) / 3) AS hiring,
            greatest(0, least(1, employee_growth_rate / 0.5e0)) AS growth,
            least(1, funding_events_90d / 2) AS funding, least(1, news_mentions_30d / 10) AS news
        FROM {features}))"""


def _build_scores_query(days_back: str) -> str:
    company_days = f"(SELECT *, {x.SCORE_DATE} - unnest({days_back})::INTEGER AS day FROM companies)"
    return add_scores(add_features(company_days))


SCORED_COMPANIES = _build_scores_query("[0]")
INDUSTRY_JOIN = "LEFT JOIN code_lists industry ON industry.kind = 'industry' AND industry.code = industry_code"

ACTIVITY_FEATURES = f"""
SELECT company_id, job_postings_30d, job_postings_prev_30d, funding_events_90d, news_mentions_30d
FROM {SCORED_COMPANIES}
"""

DAILY_INTENT_SCORES = f"""
SELECT company_id, day AS score_date, hiring_intent, growth_intent, funding_intent, composite_score,
    'v1.0.0' AS model_version
FROM {SCORED_COMPANIES}
"""

INTENT_BREAKDOWN = f"""
WITH weighted AS (
    SELECT *, [0.35e0 * hiring_intent, 0.3e0 * growth_intent, 0.25e0 * funding_intent, 0.1e0 * news_intent] AS added
    FROM {SCORED_COMPANIES})
SELECT company_id, hiring_intent, growth_intent, funding_intent, news_intent, composite_score,
    if(list_max(added) > 0, ['hiring', 'growth', 'funding', 'news'][list_position(added, list_max(added))], NULL)
        AS leading_signal
FROM weighted
"""

INTENT_SCORE_BACKFILL = f"""
SELECT company_id, day AS score_date, hiring_intent, growth_intent, funding_intent, composite_score
FROM {_build_scores_query("range(30)")}
"""

INTENT_MART = f"""
SELECT company_id, day AS score_date, company_name, prefecture_code, prefecture.code_name AS prefecture_name,
    industry_code, industry.code_name AS industry_name, industry.sector, composite_score,
    rank() OVER (ORDER BY composite_score DESC) AS overall_rank,
    rank() OVER (PARTITION BY prefecture_code ORDER BY composite_score DESC) AS prefecture_rank,
    rank() OVER (PARTITION BY industry_code ORDER BY composite_score DESC) AS industry_rank
FROM {SCORED_COMPANIES} {INDUSTRY_JOIN}
LEFT JOIN code_lists prefecture ON prefecture.kind = 'prefecture' AND prefecture.code = prefecture_code
"""

TOP_PROSPECTS = f"""
WITH signals AS (
    SELECT company_id, activity_type AS signal_type, activity_date AS signal_date, title AS signal_title
    FROM activities WHERE activity_date < {x.RUN_TIME} AND activity_type IN ('job_posting', 'funding', 'news')
    QUALIFY row_number() OVER (PARTITION BY company_id {ORDER_BY_LATEST}) = 1)
SELECT (row_number() OVER (ORDER BY composite_score DESC, company_id))::INTEGER AS prospect_rank, company_id,
    company_name, composite_score, signal_type, signal_date, signal_title
FROM {SCORED_COMPANIES} LEFT JOIN signals USING (company_id) QUALIFY prospect_rank <= 20
"""

TARGET_LIST = f"""
SELECT company_id, row_number() OVER (ORDER BY composite_score DESC, company_id) AS list_position, company_name,
    prefecture_code, sector, employee_count, job_postings_30d, composite_score
FROM {SCORED_COMPANIES} {INDUSTRY_JOIN}
WHERE prefecture_code IN ('11', '12', '13', '14', '23', '27') AND employee_count BETWEEN 10 AND 999
    AND sector IN ('construction', 'manufacturing', 'information') AND composite_score >= 0.2e0
    AND job_postings_30d >= 1
"""

INTENT_MOVERS = f"""
SELECT company_id, company_name, first(composite_score ORDER BY day) AS previous_score,
    last(composite_score ORDER BY day) AS current_score,
    (current_score::DECIMAL(6, 4) - previous_score::DECIMAL(6, 4))::DOUBLE AS score_change,
    if(score_change > 0, 'up', 'down') AS direction
FROM {_build_scores_query("[0, 7]")} GROUP BY company_id, company_name HAVING abs(score_change) >= 0.1e0
"""

MARKET_SEGMENTS = f"""
WITH placed AS (
    SELECT CASE WHEN prefecture_code IN ('08', '09', '10', '11', '12', '13', '14') THEN 'kanto'
            WHEN prefecture_code IN ('25', '26', '27', '28', '29', '30') THEN 'kansai'
            WHEN prefecture_code <> '' THEN 'other' ELSE 'unknown' END AS area,
        coalesce({x.size_segment("employee_count")}, 'unknown') AS size, coalesce(sector, 'unknown') AS trade,
        employee_count, composite_score, unnest([0, 1, 2, 3]) AS depth
    FROM {SCORED_COMPANIES} {INDUSTRY_JOIN})
SELECT depth, if(depth >= 1, area, 'all') AS region, if(depth >= 2, size, 'all') AS size_segment,
    if(depth = 3, trade, 'all') AS sector, count(*) AS company_count,
    coalesce(sum(employee_count) FILTER (employee_count >= 0), 0)::BIGINT AS employees,
    sum(round(composite_score * 10000)) / count(*) / 10000 AS mean_score,
    count(*) FILTER (composite_score >= 0.5) AS high_intent
FROM placed GROUP BY ALL
"""
