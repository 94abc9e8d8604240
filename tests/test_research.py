"""Tests for text generation and ML models. Mojibake titles and model responses are synthetic."""

import os
import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, concat, concat_ws, lit, reflect

from firmlake.functions import templates
from firmlake.functions.language import passes_language_check
from firmlake.jobs import features
from firmlake.operators import models, research
from firmlake.plans import deals as deal_plans
from firmlake.plans import research as plans
from firmlake.plans.crm_sql import CURRENT_LEADS
from firmlake.plans.deals_sql import SILVER_CRM_DEALS
from firmlake.plans.research_sql import STALE_SUMMARIES
from firmlake.sources import tables as schemas
from tests.brute_force import read_rows
from tests.support import DAY, at, make_df, to_mojibake, run_sql, values

NOW = at("07-01")


def auc(positives, negatives):
    return (
        sum((a > b) + (a == b) / 2 for a in positives for b in negatives)
        / len(positives)
        / len(negatives)
    )


@pytest.fixture
def companies(spark):
    named_company = {"company_id": "a", "company_name": "青空"}
    return make_df(
        spark,
        schemas.COMPANIES,
        [named_company, {"company_id": "b", "company_name": ""}],
    )


@pytest.fixture
def activities(spark):
    titles = {
        "06-01": "新工場を建設",
        "06-02": to_mojibake("お知らせです"),
        "06-03": "English only",
        "07-09": "未来の話",
    }
    rows = [
        {
            "activity_id": day,
            "company_id": "a",
            "activity_type": "news",
            "activity_date": at(day),
            "title": title,
        }
        for day, title in titles.items()
    ]
    return make_df(spark, schemas.ACTIVITIES, rows)


def test_refresh_updates_only_stale_summaries_and_is_idempotent(spark, tables, lake):
    stale_ids = set(run_sql(tables, STALE_SUMMARIES)["company_id"].to_pylist())
    original_summaries = {
        row["company_id"]: row for row in read_rows(tables, "ai_summaries")
    }
    result_df = plans.company_summary_batch(spark, tables, lake.root)
    assert result_df.filter(
        col("refreshed") & ~passes_language_check(col("summary_text"))
    ).isEmpty()
    rows = result_df.toArrow().to_pylist()
    assert len(rows) == len(read_rows(tables, "companies"))
    for row in rows:
        assert row.pop("refreshed") == (row["company_id"] in stale_ids)
        if row["company_id"] in stale_ids:
            assert (row["generated_at"], row["expires_at"]) == (
                NOW,
                NOW + timedelta(days=30),
            )
        else:
            assert row.items() <= original_summaries[row["company_id"]].items()
    assert (
        plans.company_summary_batch(spark, tables, lake.root)
        .filter("refreshed")
        .isEmpty()
    )


def test_summary_generation_uses_only_valid_titles_and_quarantines_invalid_output(
    spark, lake, companies, activities
):
    def generate_summary(facts):
        return concat_ws("/", lit("News"), facts["headlines"])

    features.refresh_summaries(
        companies, activities, lake.features, NOW, generate_summary
    )
    assert values(
        features.company_summaries(lake.features).read(spark), "summary_text"
    ) == ["News/新工場を建設"]
    rejected = values(
        features.rejected_summaries(lake.features).read(spark), "company_id", "errors"
    )
    assert rejected == [("b", ["no Japanese characters found (primary=latin)"])]


def test_openers_isolate_deal_history_by_tenant(spark, companies, activities):
    deals_df = make_df(
        spark,
        "tenant_id bigint, company_id string, outcome string",
        [(1, "a", "won"), (2, "a", "lost")],
    )
    openers_df = research.generate_openers(
        companies, activities, deals_df, NOW, templates.opener_template
    )
    opener_texts = {
        (row.company_id, row.tenant_id): row.hook_talk for row in openers_df.collect()
    }
    assert set(opener_texts) == {("a", None), ("a", 1), ("a", 2), ("b", None)}
    assert [key for key, text in opener_texts.items() if "お取引" in text] == [("a", 1)]
    assert all(
        ("新工場を建設" in text) == (company_id == "a")
        for (company_id, _), text in opener_texts.items()
    )


def test_openers_exclude_stale_signals_and_are_not_recomputed(
    spark, companies, activities
):
    def generate_random_opener(facts):
        return concat(
            templates.opener_template(facts),
            reflect(lit("java.util.UUID"), lit("randomUUID")),
        )

    deals_df = make_df(spark, "tenant_id bigint, company_id string, outcome string", [])
    openers_df = research.generate_openers(
        companies, activities, deals_df, NOW + timedelta(days=1), generate_random_opener
    )
    assert values(openers_df, "signal_title") == [None, None]
    assert values(openers_df, "hook_talk") == values(openers_df, "hook_talk")


def test_every_sample_company_gets_an_opener(spark, tables):
    openers_df = plans.hook_talk_generation(spark, tables).filter(
        "tenant_id IS NULL AND hook_talk IS NOT NULL"
    )
    assert values(openers_df, "company_id") == sorted(
        row["company_id"] for row in read_rows(tables, "companies")
    )


def test_lead_scoring_requires_valid_model_response(spark, activities):
    responses = [
        '{"score": 70, "reason": "求人が多い"}',
        '{"score": 170, "reason": "高い"}',
        '{"score": 7, "reason": "ok"}',
        "70",
    ]
    corporate_numbers = [f"{n:013}" for n in range(len(responses) + 1)]
    company_rows = [
        {"company_id": n, "corporate_number": n, "company_name": response}
        for n, response in zip(corporate_numbers, responses)
    ]
    lead_rows = [
        {
            "event_id": int(n),
            "object_id": int(n),
            "object_type": "lead",
            "corporate_number": n,
        }
        for n in corporate_numbers
    ]
    input_dfs = (
        make_df(spark, schemas.CRM_EVENTS, lead_rows),
        make_df(spark, schemas.COMPANIES, company_rows),
        activities,
    )
    scored_df = research.rate_leads(
        *input_dfs, DAY, NOW, rater=lambda facts: facts["company_name"]
    )
    statuses = [row[1:] for row in values(scored_df, "lead_id", "status", "lead_score")]
    assert statuses == [("scored", 70), *[("bad_reply", None)] * 3, ("unmatched", None)]


def test_rubric_scores_every_sample_lead(spark, tables):
    status_expr = "if(company_id IS NULL, 'unmatched', 'scored')"
    expected_sql = (
        f"SELECT tenant_id, lead_id, company_id, {status_expr} FROM {CURRENT_LEADS}"
    )
    scored_df = plans.lead_scoring(spark, tables).filter("lead_score BETWEEN 0 AND 100")
    actual = values(scored_df, "tenant_id", "lead_id", "company_id", "status")
    assert actual == sorted(
        tuple(row.values()) for row in run_sql(tables, expected_sql).to_pylist()
    )


def test_switch_model_generalizes_to_held_out_companies(spark, tables, tmp_path):
    labels = {
        row["company_id"]: (row["employee_count"] or 0) >= 50
        for row in read_rows(tables, "companies")
    }
    train_labels = list(labels.items())[::2]
    holdout_labels = list(labels.items())[1::2]
    make_df(spark, "company_id string, switched boolean", train_labels).write.parquet(
        str(tmp_path / "switches")
    )
    scores = plans.ec_switch_score(
        spark, tables, switches=str(tmp_path / "switches")
    ).collect()
    predictions = {row.company_id: row.model_score for row in scores}
    assert len(scores) == len(predictions) == len(labels)
    assert (
        auc(
            *(
                [
                    predictions[company_id]
                    for company_id, switched in holdout_labels
                    if switched == label
                ]
                for label in (True, False)
            )
        )
        > 0.9
    )
    assert all(
        row.ec_switch_score == round((row.rule_score + row.model_percentile) / 2, 4)
        for row in scores
    )
    assert scores[0].label == "known_switches" and scores[0].held_out_auc > 0.9


def test_default_switch_score_reports_proxy_label_and_differs_from_rule_score(
    spark, tables
):
    scores_df = plans.ec_switch_score(spark, tables)
    ((label, held_out_auc),) = values(
        scores_df.select("label", "held_out_auc").distinct()
    )
    assert label == "online_seller_proxy" and held_out_auc > 0.8
    assert scores_df.corr("rule_score", "ec_switch_score") < 0.97


def test_win_model_ranks_held_out_deals_and_persists_scores_and_metrics(spark, lake):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    predictions = deal_plans.intent_model(spark, data_dir, lake.root).collect()
    held_out_keys = [
        (deal["tenant_id"], deal["deal_id"])
        for deal in run_sql(data_dir, SILVER_CRM_DEALS).to_pylist()
        if deal["company_id"] and (deal["closed_at"] or NOW) >= at("06-01")
    ]
    assert sorted(row[:2] for row in predictions) == sorted(held_out_keys)
    held_out_auc = auc(
        *(
            [row.win_probability for row in predictions if row.outcome == outcome]
            for outcome in ("won", "lost")
        )
    )
    assert held_out_auc >= 0.6
    assert values(features.model_quality(lake.features).read(spark), "auc") == [
        pytest.approx(held_out_auc)
    ]
    assert features.model_scores(lake.features).read(spark).count() == len(
        read_rows(data_dir, "companies")
    )


def test_training_ignores_row_order_and_requires_both_classes(spark):
    rng = random.Random(8)
    feature_schema = ", ".join(
        f"{name} double" for name in (*models.FEATURES, *models.COMPANY_FEATURES)
    )
    rows = [
        (
            1,
            deal_id,
            rng.choice(["won", "lost"]),
            *(rng.choice([None, rng.random()]) for _ in range(7)),
        )
        for deal_id in range(200)
    ]
    deals_df = make_df(
        spark,
        f"tenant_id bigint, deal_id bigint, outcome string, {feature_schema}",
        rows,
    )

    def train_and_predict(train_df):
        model = models.train_win_model(train_df)
        return values(
            models.with_win_probability(deals_df, model), "deal_id", "win_probability"
        )

    assert train_and_predict(deals_df) == train_and_predict(deals_df.repartition(7))
    assert train_and_predict(deals_df.filter("outcome = 'won'")) == [
        (n, 0.5) for n in range(200)
    ]
