"""Deals: current state, win rate analysis and evaluation of intent scores as a predictor of wins."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firmlake.functions.scoring import Weights
from firmlake.functions.times import start_of_day
from firmlake.jobs import crm, features
from firmlake.operators import deals
from firmlake.plans import AS_OF
from firmlake.plans._inputs import (
    load_current_deals,
    load_deals_with_features,
    load_scored_companies,
)
from firmlake.sources.lake import open_lake
from firmlake.sources.tables import read_tables

# The current weights and a challenger that weights all four score components equally.
WEIGHT_VARIANTS = {"a": Weights(), "b": Weights(0.25, 0.25, 0.25, 0.25)}


def silver_crm_deals(
    spark: SparkSession, tables: str, lake: str | None = None
) -> DataFrame:
    """Merge deal webhook events into one silver row per deal, linked to the company master."""
    silver = open_lake(spark, lake).silver
    crm.merge_deals(*read_tables(spark, tables, "crm_events", "companies"), silver)
    return crm.stored_deals(silver).read(spark)


def deal_history_analysis(spark: SparkSession, tables: str) -> DataFrame:
    """Compute win rate, revenue and median days to win per tenant and sector."""
    return deals.summarize_wins_by_sector(
        load_current_deals(spark, tables),
        *read_tables(spark, tables, "companies", "code_lists")
    )


def deal_feature_store(
    spark: SparkSession, tables: str, lake: str | None = None
) -> DataFrame:
    """Store each deal with its company's point-in-time intent features, as known just before the deal opened."""
    features_zone = open_lake(spark, lake).features
    activities, headcounts = read_tables(spark, tables, "activities", "headcounts")
    features.build_deal_features(
        load_current_deals(spark, tables), activities, headcounts, features_zone
    )
    return features.deal_features(features_zone).read(spark)


def intent_conversion_lift(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the win rate and conversion lift for each intent score band."""
    return deals.compute_conversion_lift(load_deals_with_features(spark, tables))


def intent_ab_comparison(
    spark: SparkSession, tables: str, variants: Mapping[str, Weights] = WEIGHT_VARIANTS
) -> DataFrame:
    """Compare intent weight variants by how well they rank won deals above lost deals (AUC)."""
    return deals.compare_weights(load_deals_with_features(spark, tables), variants)


def intent_model(
    spark: SparkSession, tables: str, lake: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Train boosted trees on deals closed before the ``as_of`` month and predict win probability for the rest."""
    predictions = features.train_and_score_intent(
        load_deals_with_features(spark, tables),
        load_scored_companies(spark, tables, as_of),
        open_lake(spark, lake).features,
        as_of,
        cutoff=start_of_day(as_of.replace(day=1)),
    )
    return predictions.select(
        *deals.DEAL_KEY, "company_id", "outcome", "win_probability"
    )
