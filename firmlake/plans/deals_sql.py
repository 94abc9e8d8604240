"""DuckDB reference queries for ``plans.deals``, excluding the ML model."""

from firmlake.plans import expressions_sql as x
from firmlake.plans.crm_sql import ACCOUNTS
from firmlake.plans.intent_sql import INDUSTRY_JOIN, add_features, add_scores


def _last_non_null(column: str) -> str:
    return (
        f"last({column} ORDER BY occurred_at, event_id) FILTER ({column} IS NOT NULL)"
    )


SILVER_CRM_DEALS = f"""
WITH folded AS (
    SELECT tenant_id, object_id AS deal_id, {_last_non_null("crm")} AS crm, {_last_non_null("account_id")} AS account_id,
        lower({x.strip(_last_non_null("stage"))}) AS stage, {_last_non_null("amount_jpy")} AS amount_jpy,
        min(occurred_at) AS opened_at, max(occurred_at) AS last_event_at, count(*) AS event_count
    FROM {x.EVENTS} WHERE object_type = 'deal' GROUP BY tenant_id, object_id)
SELECT tenant_id, deal_id, account_id,
    (SELECT min(company_id) FROM {ACCOUNTS} a WHERE a.crm = d.crm AND a.account_id = d.account_id) AS company_id,
    stage, if(stage IN ('won', 'lost'), stage, 'open') AS outcome, amount_jpy, opened_at,
    if(stage IN ('won', 'lost'), last_event_at, NULL) AS closed_at, event_count
FROM folded d
"""

_DEALS_WITH_FEATURES = add_features(
    f"(SELECT *, {x.utc_date('opened_at')} - 1 AS day FROM ({SILVER_CRM_DEALS}) WHERE company_id IS NOT NULL)",
    as_known=True,
)

DEAL_HISTORY_ANALYSIS = f"""
SELECT tenant_id, coalesce(sector, 'unknown') AS sector, count(*) AS deals, count(*) FILTER (outcome = 'won') AS won,
    count(*) FILTER (outcome = 'lost') AS lost, won / nullif(won + lost, 0) AS win_rate,
    coalesce(sum(amount_jpy) FILTER (outcome = 'won'), 0)::BIGINT AS won_amount_jpy,
    median(epoch_us(closed_at) - epoch_us(opened_at)) FILTER (outcome = 'won') / 86400e6 AS median_days_to_win
FROM ({SILVER_CRM_DEALS}) LEFT JOIN companies USING (company_id) {INDUSTRY_JOIN} GROUP BY 1, 2
"""

DEAL_FEATURE_STORE = f"""
SELECT tenant_id, deal_id, company_id, outcome, day AS feature_date, job_postings_30d, job_postings_prev_30d,
    funding_events_90d, news_mentions_30d, employee_growth_rate, composite_score
FROM {add_scores(_DEALS_WITH_FEATURES)}
"""

INTENT_CONVERSION_LIFT = f"""
WITH bands AS (
    SELECT least(floor(composite_score::DECIMAL(6, 4) * 10), 9)::INTEGER AS score_band, count(*) AS deals,
        count(*) FILTER (outcome = 'won') AS won, won / deals AS win_rate
    FROM ({DEAL_FEATURE_STORE}) WHERE outcome <> 'open' GROUP BY score_band)
SELECT *, win_rate / nullif(sum(won) OVER () / sum(deals) OVER (), 0) AS lift FROM bands
"""


def _build_variant_query(name: str, weights: tuple[float, ...]) -> str:
    return f"""(
    WITH scored AS MATERIALIZED (
        SELECT outcome, round(composite_score * 10000) AS points FROM {add_scores("featured", weights)})
    SELECT '{name}' AS variant, count(*) AS deals, avg(points) FILTER (outcome = 'won') / 10000 AS mean_won_score,
        avg(points) FILTER (outcome = 'lost') / 10000 AS mean_lost_score,
        (SELECT avg((sign(w.points - l.points) + 1) / 2) FROM scored w, scored l
            WHERE w.outcome = 'won' AND l.outcome = 'lost') AS auc
    FROM scored)"""


INTENT_AB_COMPARISON = f"""
WITH featured AS MATERIALIZED (SELECT * FROM {_DEALS_WITH_FEATURES} WHERE outcome <> 'open')
SELECT * FROM {_build_variant_query("a", (0.35, 0.30, 0.25, 0.10))}
UNION ALL SELECT * FROM {_build_variant_query("b", (0.25, 0.25, 0.25, 0.25))}
"""
