"""Spark ML models for deal win probability and lookalike company scoring."""

import math
from datetime import date

from pyspark.ml import Model, Pipeline
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    length,
    lit,
    pmod,
    when,
    xxhash64,
    year,
)

from firmlake.functions.numbers import round_exact
from firmlake.functions.scoring import SCORE_PLACES
from firmlake.functions.segments import get_region_by_code, size_segment
from firmlake.functions.text import is_non_empty
from firmlake.operators.deals import DEAL_KEY, is_won, evaluate_ranking
from firmlake.operators.enrichment import with_sector
from firmlake.operators.intent import FEATURES
from firmlake.operators.ordering import with_score_ranks
from firmlake.sources.files import checkpoint_dataframe

WIN_MODEL_VERSION = "gbt-1.0.0"
COMPANY_FEATURES = ("employee_count", "capital_amount")
# Fallback probability when no model can be trained.
DEFAULT_PROBABILITY = 0.5

# Sectors that sell goods, and so may run an online shop.
ONLINE_SELLING_SECTORS = ("trade", "manufacturing")

_ROWS_PER_TRAINING_TASK = 50_000
# Hold out one in this many labelled companies for model evaluation.
_HOLD_OUT_EVERY = 5


def train_win_model(closed_deals: DataFrame) -> GBTClassificationModel | None:
    """Train gradient-boosted trees to classify deals as won or lost. Return None if either class is missing.

    Rows are partitioned and sorted by deal key alone, so training is deterministic.
    """
    examples = closed_deals.select(
        *DEAL_KEY, is_won().cast("double").alias("label"), _win_feature_vector()
    )
    class_counts = dict(examples.groupBy("label").count().collect())
    if len(class_counts) < 2:
        return None
    num_partitions = math.ceil(sum(class_counts.values()) / _ROWS_PER_TRAINING_TASK)
    # Each level of each tree costs a pass over the deals, and seven features do not benefit from deeper trees.
    gbt = GBTClassifier(
        maxIter=10, maxDepth=2, stepSize=0.2, minInstancesPerNode=25, seed=1
    )
    return gbt.fit(
        checkpoint_dataframe(
            examples.repartition(num_partitions, *DEAL_KEY).sortWithinPartitions(
                *DEAL_KEY
            )
        )
    )


def with_win_probability(
    df: DataFrame, model: GBTClassificationModel | None
) -> DataFrame:
    """Add ``win_probability`` to a DataFrame that has the intent and company features."""
    return _with_probability(
        df.select("*", _win_feature_vector()), model, "win_probability"
    ).drop("features")


def compute_switch_scores(
    companies: DataFrame, code_lists: DataFrame, labels: DataFrame, as_of: date
) -> DataFrame:
    """Score each company's propensity to switch e-commerce platform by averaging rule-based and model scores.

    The rules reward selling goods, having a website and a mid-market size. The model is a logistic regression on
    firmographics, trained on ``labels`` (``company_id`` and ``switched``). Its probability, ``model_score``, is
    converted to a percentile over all companies, so it spans the same range as the rule score even for a rare outcome.
    ``held_out_auc`` is the model's AUC on the holdout set; 0.5 is no better than random.
    """
    employees = col("employee_count")
    rules = [
        (0.5, col("sector").isin(*ONLINE_SELLING_SECTORS)),
        (0.3, is_non_empty(col("website_url"))),
        (0.2, employees.between(10, 999)),
    ]
    features = {
        "sector": col("sector"),
        "listing": col("listing_status"),
        "region": get_region_by_code(col("prefecture_code")),
        "size": size_segment(employees),
        "capital_digits": length(col("capital_amount").cast("string")),
        "decades_old": floor((as_of.year - year("founded_date")) / 10),
    }
    company_labels = labels.groupBy("company_id").agg(
        F.max("switched").cast("double").alias("label")
    )
    examples = checkpoint_dataframe(
        with_sector(companies, code_lists)
        .join(company_labels, "company_id", "left")
        .select(
            "company_id",
            sum(
                when(condition, weight).otherwise(0.0) for weight, condition in rules
            ).alias("rule_score"),
            "label",
            *(feature.cast("string").alias(name) for name, feature in features.items()),
        )
    )
    label = col("label")
    is_holdout = pmod(xxhash64("company_id"), lit(_HOLD_OUT_EVERY)) == 0
    train_df = examples.filter(label.isNotNull() & ~is_holdout)
    stages = [
        FeatureHasher(inputCols=list(features), outputCol="features", numFeatures=1024),
        LogisticRegression(maxIter=20, regParam=0.05),
    ]
    model = (
        Pipeline(stages=stages).fit(train_df)
        if train_df.select("label").distinct().count() == 2
        else None
    )
    scored = checkpoint_dataframe(_with_probability(examples, model, "model_score"))
    holdout_df = scored.filter(is_holdout).withColumn(
        "outcome", when(label == 1, "won").when(label == 0, "lost")
    )
    auc = evaluate_ranking(holdout_df, "model_score").first()["auc"]

    ranked = with_score_ranks(
        scored, "company_id", "model_score", {"model_rank": lit(0)}
    )
    percentile = (
        1 - (col("model_rank") - 1) / scored.count()
        if model
        else lit(DEFAULT_PROBABILITY)
    )
    blended = ranked.withColumns(
        {"model_percentile": percentile, "blend": (col("rule_score") + percentile) / 2}
    )
    score = round_exact(col("blend"), SCORE_PLACES).alias("ec_switch_score")
    holdout_auc = lit(auc).cast("double").alias("held_out_auc")
    return blended.select(
        "company_id",
        "rule_score",
        "model_score",
        "model_percentile",
        score,
        holdout_auc,
    )


def build_online_seller_labels(
    companies: DataFrame, code_lists: DataFrame
) -> DataFrame:
    """Build proxy switch labels: only a company that sells goods and has a website can have a shop to migrate."""
    sells_online = col("sector").isin(*ONLINE_SELLING_SECTORS) & is_non_empty(
        col("website_url")
    )
    return with_sector(companies, code_lists).select(
        "company_id", sells_online.alias("switched")
    )


def _win_feature_vector() -> Column:
    """Assemble the feature vector. Nulls are imputed as -1, a sentinel that a tree can split from real values."""
    values = [
        coalesce(col(name).cast("double"), lit(-1.0))
        for name in (*FEATURES, *COMPANY_FEATURES)
    ]
    return array_to_vector(array(*values)).alias("features")


def _with_probability(df: DataFrame, model: Model | None, output_col: str) -> DataFrame:
    if model is None:
        return df.withColumn(output_col, lit(DEFAULT_PROBABILITY))
    predictions = model.transform(df).select(
        *df.columns, vector_to_array(col("probability"))[1].alias(output_col)
    )
    return predictions.withColumn(
        output_col, round_exact(col(output_col), SCORE_PLACES)
    )
