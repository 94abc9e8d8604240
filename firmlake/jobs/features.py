"""Populate the feature layer and prospect mart with scores, training data, models, summaries and embeddings."""

from datetime import date, datetime, timedelta
from uuid import uuid4

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from firmlake.functions.templates import TEMPLATE_VERSION, summary_template
from firmlake.functions.times import start_of_next_day
from firmlake.jobs.companies import company_dimension
from firmlake.jobs.signals import clean_activity_facts, employee_trend_facts
from firmlake.operators.deals import (
    DEAL_KEY,
    with_features_at_opening,
    evaluate_ranking,
)
from firmlake.operators.embedding import Encoder, embed_titles, hashed_characters
from firmlake.operators.intent import score_companies, compute_score_history
from firmlake.operators.models import (
    COMPANY_FEATURES,
    WIN_MODEL_VERSION,
    train_win_model,
    with_win_probability,
)
from firmlake.operators.prospects import rank_prospects
from firmlake.operators.research import (
    TextGenerator,
    find_stale_summaries,
    generate_summaries,
)
from firmlake.operators.skew import salted_join
from firmlake.sources import tables
from firmlake.sources.files import checkpoint_dataframe
from firmlake.sources.lake import Dataset, KeyedTable, Lake

INTENT_SCORES_SCHEMA = """
    company_id string, score_date date, hiring_intent double, growth_intent double, funding_intent double,
    composite_score double, model_version string"""
INTENT_MART_SCHEMA = """
    company_id string, score_date date, company_name string, prefecture_code string, prefecture_name string,
    industry_code string, industry_name string, sector string, composite_score double, overall_rank bigint,
    prefecture_rank bigint, industry_rank bigint"""
DEAL_FEATURES_SCHEMA = """
    tenant_id bigint, deal_id bigint, company_id string, outcome string, feature_date date,
    job_postings_30d bigint, job_postings_prev_30d bigint, funding_events_90d bigint, news_mentions_30d bigint,
    employee_growth_rate double, composite_score double"""
MODEL_QUALITY_SCHEMA = """
    score_date date, model_version string, model_path string, deals bigint, mean_won_score double,
    mean_lost_score double, auc double"""


def intent_scores(features: str) -> Dataset:
    """Return the dataset of company intent scores, partitioned by score date."""
    return Dataset(f"{features}/intent_scores", INTENT_SCORES_SCHEMA, ("score_date",))


def prospect_mart(gold: str) -> Dataset:
    """Return the mart of ranked prospects and their dimension attributes, partitioned by score date."""
    return Dataset(
        f"{gold}/mart_intent_scores",
        INTENT_MART_SCHEMA,
        ("score_date",),
        sort_by=("prefecture_code",),
    )


def deal_features(features: str) -> Dataset:
    """Return the training dataset of deal outcomes and point-in-time company features from before each deal opened."""
    return Dataset(f"{features}/deal_features", DEAL_FEATURES_SCHEMA)


def model_scores(features: str) -> Dataset:
    """Return the dataset of predicted win probabilities per company, partitioned by score date."""
    schema = "company_id string, score_date date, win_probability double, model_version string"
    return Dataset(f"{features}/model_intent_scores", schema, ("score_date",))


def model_quality(features: str) -> Dataset:
    """Return the dataset of model paths and holdout ranking metrics, partitioned by score date."""
    return Dataset(f"{features}/model_quality", MODEL_QUALITY_SCHEMA, ("score_date",))


def title_embeddings(features: str) -> Dataset:
    """Return the dataset of embeddings for activity titles that pass language validation."""
    schema = "activity_id string, company_id string, activity_type string, embedding array<float>"
    return Dataset(f"{features}/embeddings", schema)


def company_summaries(features: str) -> KeyedTable:
    """Return the table holding each company's current summary."""
    return KeyedTable(f"{features}/ai_summaries", tables.AI_SUMMARIES, ("company_id",))


def rejected_summaries(features: str) -> Dataset:
    """Return the quarantine dataset of generated summaries that failed language validation."""
    return Dataset(
        f"{features}/quarantine/ai_summaries",
        f"{tables.AI_SUMMARIES}, errors array<string>",
    )


def sales_openers(features: str) -> Dataset:
    """Return the dataset of generated sales openers, partitioned by date."""
    schema = """
        company_id string, tenant_id bigint, signal_title string, deals_won bigint, deals_lost bigint,
        deals_open bigint, hook_talk string, dt date"""
    return Dataset(f"{features}/hook_talks", schema, ("dt",))


def write_daily_scores(
    companies: DataFrame,
    activities: DataFrame,
    headcounts: DataFrame,
    features: str,
    day: date,
) -> None:
    """Score every company for ``day`` and overwrite only that partition."""
    intent_scores(features).replace_days(
        score_companies(companies, activities, headcounts, day), [day]
    )


def backfill_scores(
    companies: DataFrame,
    activities: DataFrame,
    headcounts: DataFrame,
    features: str,
    start_date: date,
    end_date: date,
) -> list[date]:
    """Backfill scores from ``start_date`` to ``end_date`` inclusive in a single pass, and return the dates."""
    days = [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    if days:
        intent_scores(features).replace_days(
            compute_score_history(companies, activities, headcounts, days), days
        )
    return days


def build_mart(
    scored_companies: DataFrame, code_lists: DataFrame, gold: str, day: date
) -> None:
    """Rank the companies scored for ``day`` and overwrite only that partition of the mart."""
    prospect_mart(gold).replace_days(
        rank_prospects(scored_companies, code_lists), [day]
    )


def build_deal_features(
    deals: DataFrame, activities: DataFrame, headcounts: DataFrame, features: str
) -> None:
    """Rebuild the training dataset."""
    deal_features(features).overwrite(
        with_features_at_opening(deals, activities, headcounts)
    )


def train_and_score_intent(
    deals_with_features: DataFrame,
    scored_companies: DataFrame,
    features: str,
    day: date,
    cutoff: datetime,
) -> DataFrame:
    """Train on deals closed before ``cutoff``, then save the model, its holdout metrics and its company scores.

    ``scored_companies`` holds the company features as of ``day``. The model is saved and reloaded before
    making predictions. Returns the holdout deals with their ``win_probability``.
    """
    company_features = scored_companies.select("company_id", *COMPANY_FEATURES)
    examples = checkpoint_dataframe(
        salted_join(
            checkpoint_dataframe(deals_with_features),
            company_features,
            ["company_id"],
            DEAL_KEY,
        )
    )
    closed_before_cutoff = (col("closed_at") < cutoff).eqNullSafe(True)
    model = train_win_model(examples.filter(closed_before_cutoff))
    model_path = (
        f"{features}/models/{WIN_MODEL_VERSION}/{day}/{uuid4().hex}" if model else None
    )
    if model:
        model.save(model_path)
        model = GBTClassificationModel.load(model_path)

    metadata = {
        "score_date": lit(day),
        "model_version": lit(WIN_MODEL_VERSION),
        "model_path": lit(model_path),
    }
    holdout = with_win_probability(examples.filter(~closed_before_cutoff), model)
    model_quality(features).replace_days(
        evaluate_ranking(holdout, "win_probability").withColumns(metadata), [day]
    )
    model_scores(features).replace_days(
        with_win_probability(scored_companies, model).withColumns(metadata), [day]
    )
    return holdout


def embed_new_titles(
    activities: DataFrame, features: str, encoder: Encoder = hashed_characters
) -> None:
    """Append embeddings for activities that lack one, without re-encoding the rest."""
    embeddings = title_embeddings(features)
    embeddings.append(
        embed_titles(activities, encoder, skip=embeddings.read(activities.sparkSession))
    )


def refresh_summaries(
    companies: DataFrame,
    activities: DataFrame,
    features: str,
    now: datetime,
    generator: TextGenerator = summary_template,
    version: str = TEMPLATE_VERSION,
) -> DataFrame:
    """Regenerate missing, expired and outdated summaries, and return those that pass language validation."""
    summaries = company_summaries(features)
    stale = find_stale_summaries(
        companies, activities, summaries.read(companies.sparkSession), now
    )
    generated = generate_summaries(stale, activities, now, generator, version)
    is_valid = size("errors") == 0
    rejected_summaries(features).append_new(
        generated.filter(~is_valid), ["company_id", "generated_at"]
    )
    summaries.upsert(generated.filter(is_valid))
    return generated.filter(is_valid)


def build_features_from_gold(
    spark: SparkSession,
    lake: Lake,
    day: date,
    generator: TextGenerator = summary_template,
    version: str = TEMPLATE_VERSION,
) -> None:
    """Write scores for ``day`` and refresh summaries using only the gold company, activity and employee trend tables."""
    dimension = company_dimension(lake.gold).read(spark)
    facts = clean_activity_facts(lake.gold).read(spark)
    monthly_headcounts = (
        employee_trend_facts(lake.gold)
        .read(spark)
        .withColumnRenamed("month_start", "observed_on")
    )
    write_daily_scores(dimension, facts, monthly_headcounts, lake.features, day)
    refresh_summaries(
        dimension, facts, lake.features, start_of_next_day(day), generator, version
    )
