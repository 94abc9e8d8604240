"""Build the gold fact tables from raw activities and headcounts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from firmlake.functions.language import passes_language_check, language_errors
from firmlake.functions.times import utc_day
from firmlake.operators.activities import (
    count_deltas,
    detect_deltas,
    is_fresh,
    normalize_activities,
    validate_activities,
)
from firmlake.operators.headcounts import compute_monthly_trend
from firmlake.sources import tables
from firmlake.sources.files import checkpoint_dataframe
from firmlake.sources.lake import Dataset

EMPLOYEE_TREND_SCHEMA = """
    company_id string, month_start date, employee_count int, previous_month date, headcount_change int,
    growth_rate double"""


def accepted_activities(silver: str) -> Dataset:
    """Return the dataset of valid, normalised activities, partitioned by ingestion date."""
    return Dataset(f"{silver}/activities", f"{tables.ACTIVITIES}, dt date", ("dt",))


def rejected_activities(silver: str) -> Dataset:
    """Return the dataset of raw activities that failed validation, partitioned by reject reason."""
    schema = f"{tables.ACTIVITIES}, dt date, reject_reason string"
    return Dataset(
        f"{silver}/quarantine/activities", schema, ("reject_reason",), gather=False
    )


def activity_facts(gold: str) -> Dataset:
    """Return the dataset of activities that were a company's latest fresh signal on some date, partitioned by type."""
    return Dataset(
        f"{gold}/fact_activity", tables.ACTIVITIES, ("activity_type",), gather=False
    )


def clean_activity_facts(gold: str) -> Dataset:
    """Return the dataset of all accepted activities whose title passed the language gate, partitioned by type."""
    return Dataset(
        f"{gold}/fact_clean_activity",
        tables.ACTIVITIES,
        ("activity_type",),
        ("activity_date",),
    )


def language_rejected_activities(silver: str) -> Dataset:
    """Return the dataset of accepted activities whose title failed the language gate, with their errors."""
    return Dataset(
        f"{silver}/quarantine/activity_titles",
        f"{tables.ACTIVITIES}, errors array<string>",
    )


def employee_trend_facts(gold: str) -> Dataset:
    """Return the dataset of headcounts per company and observed month."""
    return Dataset(f"{gold}/fact_employee_trend", EMPLOYEE_TREND_SCHEMA)


def publish_activities(
    activities: DataFrame, companies: DataFrame, silver: str
) -> None:
    """Normalise valid activities and append them to silver. Quarantine invalid ones unchanged."""
    validated_df = checkpoint_dataframe(
        validate_activities(activities, companies).withColumn(
            "dt", utc_day(col("created_at"))
        )
    )
    is_accepted = col("reject_reason").isNull()
    rejected_activities(silver).append_new(
        validated_df.filter(~is_accepted), ["activity_id"]
    )
    accepted_activities(silver).append_new(
        normalize_activities(validated_df.filter(is_accepted)), ["activity_id"]
    )


def promote_activities(spark: SparkSession, silver: str, gold: str) -> None:
    """Idempotently append accepted activities that pass the language gate to the clean facts; quarantine the rest."""
    accepted_df = accepted_activities(silver).read(spark)
    title = col("title")
    rejected_df = accepted_df.filter(~passes_language_check(title)).withColumn(
        "errors", language_errors(title)
    )
    language_rejected_activities(silver).append_new(rejected_df, ["activity_id"])
    clean_activity_facts(gold).append_new(
        accepted_df.filter(passes_language_check(title)), ["activity_id"]
    )


def append_deltas(
    spark: SparkSession, silver_path: str, gold: str, as_of: date
) -> DataFrame:
    """Append fresh signals from the activities at ``silver_path`` to the fact table. Return their count by type."""
    activities = spark.read.schema(tables.ACTIVITIES).parquet(silver_path)
    activity_facts(gold).append_new(
        detect_deltas(activities, as_of), ["activity_id"], among=is_fresh(as_of)
    )
    return count_deltas(activities, as_of)


def build_employee_trend(
    companies: DataFrame, headcounts: DataFrame, gold: str
) -> None:
    """Rebuild the monthly headcount facts."""
    employee_trend_facts(gold).overwrite(compute_monthly_trend(companies, headcounts))
