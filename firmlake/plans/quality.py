"""Record and text quality: validation, quality gates and reprocessing of quarantined data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from firmlake.functions.language import is_garbled
from firmlake.jobs import quality as jobs
from firmlake.operators import registry, texts, validation
from firmlake.sources.lake import open_lake
from firmlake.sources.tables import read_table, read_tables


def validation_failures(spark: SparkSession, tables: str) -> DataFrame:
    """Return the company records that fail validation, with all their error messages."""
    return validation.failing_records(read_table(spark, tables, "company_records"))


def validation_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Report the company record pass rate against the 99.5% target, with failure counts per rule."""
    return validation.summarize_validation(read_table(spark, tables, "company_records"))


def validate_raw_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the record validation rules to raw registry JSON, treating type mismatches as errors."""
    return registry.validate_lines(read_table(spark, tables, "registry_lines")).select(
        "line_id", "errors", "passed"
    )


def silver_quality_gate(
    spark: SparkSession, tables: str, lake: str | None = None, strict: bool = False
) -> DataFrame:
    """Publish each source's daily batch of company records if at least 99.5% are valid, or quarantine the batch."""
    records = read_table(spark, tables, "company_records")
    return jobs.apply_quality_gate(
        records, open_lake(spark, lake).silver, strict=strict
    )


def replay_quarantine(
    spark: SparkSession,
    tables: str,
    lake: str | None = None,
    release_batches: bool = False,
) -> DataFrame:
    """Quarantine invalid company records, then apply corrections and publish the recovered records."""
    silver = open_lake(spark, lake).silver
    jobs.apply_quality_gate(
        read_table(spark, tables, "company_records"), silver, min_pass_rate=0.0
    )
    outcomes = jobs.replay_quarantined_records(spark, silver, release_batches)
    return outcomes.select(
        "record_id",
        "corporate_number",
        "postal_code",
        "employee_count",
        "errors",
        "status",
    )


def language_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile each business description: length, Japanese character ratio, primary script and suspected mojibake."""
    descriptions = read_table(spark, tables, "company_records").select(
        "record_id", "business_description"
    )
    return (
        texts.with_language_profile(descriptions, "business_description")
        .drop("business_description")
        .distinct()
    )


def displayable_summaries(spark: SparkSession, tables: str) -> DataFrame:
    """Return the stored summaries that are safe to show to Japanese users."""
    summaries = read_table(spark, tables, "ai_summaries").select(
        "company_id", "summary_text"
    )
    return texts.filter_displayable(summaries, "summary_text")


def language_gate(
    spark: SparkSession, tables: str, lake: str | None = None, allow_latin: bool = False
) -> DataFrame:
    """Route descriptions, titles and summaries to publish, drop or quarantine before any model reads them."""
    silver = open_lake(spark, lake).silver
    records, activities, summaries = read_tables(
        spark, tables, "company_records", "activities", "ai_summaries"
    )
    all_texts = texts.union_texts(
        description=records, title=activities, summary=summaries
    )
    jobs.apply_language_gate(all_texts, silver, require_japanese=not allow_latin)
    return jobs.read_text_routes(spark, silver)


def repair_mojibake(
    spark: SparkSession, tables: str, lake: str | None = None
) -> DataFrame:
    """Quarantine garbled descriptions and titles, repair them where possible and queue the rest for recrawling."""
    silver = open_lake(spark, lake).silver
    records, activities = read_tables(spark, tables, "company_records", "activities")
    jobs.apply_language_gate(
        texts.union_texts(description=records, title=activities).filter(
            is_garbled(col("text"))
        ),
        silver,
    )
    outcomes = jobs.repair_quarantined_texts(spark, silver).filter(
        col("origin").isin("description", "title")
    )
    return outcomes.select("origin", "text_id", "status", "repaired_text")
