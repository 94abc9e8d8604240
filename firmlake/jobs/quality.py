"""Quality gates for the silver layer, replay of quarantined records, and the service-level audit."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, equal_null, lit, size, struct, when

from firmlake.frames import collect_distinct_dates, exclude_existing_keys
from firmlake.functions.rules import MIN_PASS_RATE
from firmlake.functions.times import utc_day
from firmlake.operators.monitoring import TARGETS, measure_service_levels
from firmlake.operators.skew import lookup_join
from firmlake.operators.texts import repair_texts, with_routes
from firmlake.operators.validation import (
    is_valid,
    revalidate_quarantined,
    enforce_quality_gate,
    summarize_validation,
    with_errors,
)
from firmlake.sources import tables
from firmlake.sources.files import checkpoint_dataframe, exists, materialized
from firmlake.sources.lake import Dataset, KeyedTable

BATCH_KEY = ["source", "dt"]
TEXT_KEY = ["origin", "text_id"]
TEXTS_SCHEMA = "origin string, text_id string, text string"
ROUTED_TEXTS_SCHEMA = f"{TEXTS_SCHEMA}, errors array<string>, garbled_text string"
METRICS_SCHEMA = "run_id string, metric string, value double, target double"


def published_records(silver: str) -> Dataset:
    """Return the dataset of company records that passed the quality gate, partitioned by ingestion date."""
    return Dataset(
        f"{silver}/company_records", f"{tables.COMPANY_RECORDS}, dt date", ("dt",)
    )


def quarantined_records(silver: str) -> KeyedTable:
    """Return the table of quarantined company records. Valid records from a failed batch have no errors."""
    schema = f"{tables.COMPANY_RECORDS}, dt date, errors array<string>"
    return KeyedTable(f"{silver}/quarantine/company_records", schema, ("record_id",))


def routed_texts(silver: str) -> Dataset:
    """Return the dataset of all texts checked by the language gate, partitioned by route to separate the quarantines.

    A repaired text is published in addition to its quarantined original, and keeps the original in ``garbled_text``.
    """
    return Dataset(
        f"{silver}/texts",
        f"{ROUTED_TEXTS_SCHEMA}, route string",
        ("route",),
        gather=False,
    )


def published_texts(silver: str) -> Dataset:
    """Return the dataset of texts that passed the language gate or were repaired."""
    return Dataset(f"{routed_texts(silver).path}/route=publish", ROUTED_TEXTS_SCHEMA)


def recrawl_queue(silver: str) -> Dataset:
    """Return the dataset of garbled texts that cannot be repaired and must be recrawled."""
    return Dataset(f"{silver}/reprocess/texts", TEXTS_SCHEMA)


def quality_audit(ops: str) -> Dataset:
    """Return the dataset of metrics from all monitoring runs."""
    return Dataset(f"{ops}/quality/audit", f"{METRICS_SCHEMA}, met boolean")


def quality_alerts(ops: str) -> Dataset:
    """Return the dataset of metrics that missed their target."""
    return Dataset(f"{ops}/quality/alerts", METRICS_SCHEMA)


def apply_quality_gate(
    records: DataFrame,
    silver: str,
    min_pass_rate: float = MIN_PASS_RATE,
    strict: bool = False,
) -> DataFrame:
    """Publish the valid records of each batch (source and date) that meets the pass rate, and quarantine the rest.

    With ``strict``, a failed batch raises ``QualityGateError`` before anything is written. Records that are already
    published or quarantined are not rerouted. Returns each batch's validation result and row counts in both outputs.
    """
    spark = records.sparkSession
    published = published_records(silver)
    quarantine = quarantined_records(silver)
    records = records.withColumn("dt", utc_day(col("ingested_at")))
    batch_results = checkpoint_dataframe(
        summarize_validation(records, BATCH_KEY, min_pass_rate)
    )
    if strict:
        enforce_quality_gate(batch_results, BATCH_KEY)
    dates = collect_distinct_dates(batch_results, "dt")

    with_batch_status = lookup_join(
        records, batch_results.select(*BATCH_KEY, "ok"), BATCH_KEY, ["record_id"]
    )
    is_publishable = col("ok") & is_valid()
    passing, failing = (
        with_batch_status.filter(condition).dropDuplicates(["record_id"])
        for condition in (is_publishable, ~is_publishable)
    )
    existing_ids = (
        quarantine.read(spark)
        .select("record_id")
        .union(published.read(spark, dates).select("record_id"))
    )
    quarantine.upsert(
        with_errors(exclude_existing_keys(failing, existing_ids, ["record_id"]))
    )
    published.append(exclude_existing_keys(passing, existing_ids, ["record_id"]))

    outcome = when(col("ok"), "published").otherwise("quarantined").alias("outcome")
    report = batch_results.select(*BATCH_KEY, "total", "passed", "pass_rate", outcome)
    for name, df in {
        "published_rows": published.read(spark, dates),
        "quarantined_rows": quarantine.read(spark),
    }.items():
        report = report.join(
            df.groupBy(*BATCH_KEY).agg(count("*").alias(name)), BATCH_KEY, "left"
        ).fillna({name: 0})
    return report


def replay_quarantined_records(
    spark: SparkSession, silver: str, release_batches: bool = False
) -> DataFrame:
    """Publish quarantined records that are valid after corrections; keep invalid ones. Return all revalidated records.

    Valid records from a failed batch stay quarantined unless ``release_batches`` is set. Like published records,
    they supersede older records for the same company.
    """
    published = published_records(silver)
    quarantine = quarantined_records(silver)
    should_replay = (size("errors") > 0) | release_batches
    status = col("status")
    to_replay = quarantine.read(spark).filter(should_replay)
    retained = quarantine.read(spark).filter(~should_replay)
    outcomes = checkpoint_dataframe(
        revalidate_quarantined(
            to_replay, published.read(spark).unionByName(retained.drop("errors"))
        )
    )
    published.append_new(outcomes.filter(status == "recovered"), ["record_id"])
    quarantine.replace(
        retained.unionByName(
            to_replay.join(
                outcomes.filter(status == "still_invalid"), "record_id", "left_semi"
            )
        )
    )
    return outcomes


def apply_language_gate(
    texts: DataFrame, silver: str, require_japanese: bool = True
) -> None:
    """Route each text either to silver or to the quarantine for its error type.

    If a text or its validation result has changed, its previous row and any repaired version are deleted.
    """
    spark = texts.sparkSession
    target = routed_texts(silver)
    routed = with_routes(texts, require_japanese).withColumn(
        "garbled_text", lit(None).cast("string")
    )
    if exists(spark, target.path):
        target.recover(spark)
        routed = materialized(routed)
        text_and_errors = struct("text", "errors")
        joined = target.read(spark).join(
            routed.select(*TEXT_KEY, text_and_errors.alias("now")), TEXT_KEY
        )
        is_unchanged = when(
            _is_repaired(), equal_null("garbled_text", "now.text")
        ).otherwise(text_and_errors == col("now"))
        target.remove(
            materialized(joined.filter(~is_unchanged).select(*TEXT_KEY, "route")),
            [*TEXT_KEY, "route"],
        )
    target.append_new(routed, TEXT_KEY, among=~_is_repaired())


def read_text_routes(spark: SparkSession, silver: str) -> DataFrame:
    """Return the route and errors that the language gate assigned to each text."""
    return (
        routed_texts(silver)
        .read(spark)
        .filter(~_is_repaired())
        .select(*TEXT_KEY, "errors", "route")
    )


def repair_quarantined_texts(spark: SparkSession, silver: str) -> DataFrame:
    """Publish the garbled texts that can be repaired and queue the rest for recrawling. Return both groups."""
    routed_texts(silver).recover(spark)
    garbled = (
        routed_texts(silver).read(spark).filter(col("route") == "quarantine_encoding")
    )
    outcomes = checkpoint_dataframe(repair_texts(garbled))
    is_repaired = col("status") == "repaired"
    repaired_columns = {
        "garbled_text": col("text"),
        "text": col("repaired_text"),
        "errors": array(),
    }
    published_texts(silver).append_new(
        outcomes.filter(is_repaired).withColumns(repaired_columns), TEXT_KEY
    )
    recrawl_queue(silver).overwrite(outcomes.filter(~is_repaired))
    return outcomes


def audit_service_levels(
    companies: DataFrame,
    activities: DataFrame,
    crm_events: DataFrame,
    ops: str,
    run_id: str,
) -> DataFrame:
    """Measure service levels once per ``run_id`` and record alerts for missed targets. Return the run's audit rows."""
    spark = companies.sparkSession
    audit = quality_audit(ops)
    is_current_run = col("run_id") == run_id
    key = ["run_id", "metric"]
    if audit.read(spark).filter(is_current_run).count() < len(TARGETS):
        metrics = measure_service_levels(companies, activities, crm_events).withColumn(
            "run_id", lit(run_id)
        )
        audit.append_new(metrics, key, among=is_current_run)
    report = audit.read(spark).filter(is_current_run)
    quality_alerts(ops).append_new(
        report.filter(~col("met")), key, among=is_current_run
    )
    return report


def _is_repaired() -> Column:
    return col("garbled_text").isNotNull()
