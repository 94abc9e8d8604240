"""Nightly crawl pipeline: bronze ingestion, silver cleansing, quality gate, gold merge and audit."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    isnull,
    lit,
    map_from_arrays,
    max_by,
    struct,
    when,
    xxhash64,
)

from firmlake.frames import collect_distinct_dates, listed
from firmlake.functions.times import start_of_next_day, start_of_day, utc_day
from firmlake.jobs.companies import (
    CLEAN_COMPANIES_SCHEMA,
    clean_companies,
    write_cleansed_companies,
)
from firmlake.jobs.landing import crawl_items, land_crawl
from firmlake.operators.cleansing import cleanse, standardize_crawl_items
from firmlake.operators.resolution import ENTITY_KEY_TYPE, entity_key
from firmlake.operators.validation import pass_rate_columns
from firmlake.sources.files import read_marker, write_marker
from firmlake.sources.lake import KeyedTable, Lake

JOB_NAME = "daily_run"
QUALITY_GATE_RESULTS_SCHEMA = (
    "dt date, items bigint, passed bigint, pass_rate double, published boolean"
)


def crawled_companies(gold: str) -> KeyedTable:
    """Return the table of each company's latest published record. ``first_dt`` is the run date that inserted it."""
    schema = f"entity {ENTITY_KEY_TYPE}, {CLEAN_COMPANIES_SCHEMA}, first_dt date"
    return KeyedTable(f"{gold}/companies", schema, ("entity",))


def quality_gate_results(ops: str) -> KeyedTable:
    """Return the table of quality gate results and distinct company counts per crawl date."""
    return KeyedTable(
        f"{ops}/daily_run/verdicts",
        f"{QUALITY_GATE_RESULTS_SCHEMA}, companies bigint",
        ("dt",),
    )


def run_audit(ops: str) -> KeyedTable:
    """Return the audit table: one record per completed run, computed as if the runs executed in date order."""
    schema = f"{QUALITY_GATE_RESULTS_SCHEMA}, inserted bigint, updated bigint, gold_rows bigint"
    return KeyedTable(f"{ops}/daily_run/audit", schema, ("dt",))


class DailyRun:
    """Processes each run date's fetched pages through the bronze, silver and gold layers.

    Each stage writes a completion marker per date with a fingerprint of the input, and is skipped while it matches.
    Interrupted stages and dates with late-arriving pages are therefore reprocessed. When several dates are
    pending, each stage processes them in a single pass, with the same result as running them sequentially.
    """

    def __init__(self, pages: DataFrame, code_lists: DataFrame, lake: Lake):
        self.spark = pages.sparkSession
        self.pages = pages
        self.code_lists = code_lists
        self.lake = lake

    def run(self, run_dates: Iterable[date]) -> DataFrame:
        """Run all pending stages for ``run_dates`` and return their audit records."""
        days = sorted(set(run_dates))
        stages = {
            "bronze": self.land,
            "silver": self.cleanse_and_gate,
            "gold": self.merge,
            "audit": self.audit,
        }
        fingerprints = self._fingerprints(days)
        for name, stage in stages.items():
            marker_paths = {
                day: f"{self.lake.ops}/daily_run/finished/{name}/{day}" for day in days
            }
            pending_days = [
                day
                for day in days
                if read_marker(self.spark, marker_paths[day]) != fingerprints[day]
            ]
            if pending_days:
                stage(pending_days)
            for day in pending_days:
                write_marker(self.spark, marker_paths[day], fingerprints[day])
        return run_audit(self.lake.ops).read(self.spark).filter(col("dt").isin(days))

    def land(self, days: list[date]) -> None:
        """Extract profiles from the pages fetched on ``days`` and write them to bronze."""
        land_crawl(self._fetched_on(days), self.lake.bronze)

    def cleanse_and_gate(self, days: list[date]) -> None:
        """Cleanse each date independently into silver and record its quality gate result."""
        source_records = standardize_crawl_items(
            crawl_items(self.lake.bronze).read(self.spark, days)
        )
        cleansed = write_cleansed_companies(
            cleanse(source_records, self.code_lists, within=["dt"]),
            self.lake.silver,
            days,
            JOB_NAME,
        )
        status = col("status")
        gate_results = cleansed.groupBy("dt").agg(
            *pass_rate_columns(status != "quarantined"),
            count_if(status == "published").alias("companies"),
        )
        # A date with no pages still counts as a run, but publishes nothing.
        gate_results = (
            listed(self.spark, "dt", days)
            .join(gate_results, "dt", "left")
            .fillna(0)
            .fillna(False)
        )
        quality_gate_results(self.lake.ops).upsert(
            gate_results.withColumnsRenamed({"total": "items", "ok": "published"})
        )

    def merge(self, days: list[date]) -> None:
        """Upsert companies into gold for the dates that passed the quality gate.

        If a reprocessed date no longer publishes a company that gold attributes to it, gold is rebuilt from silver.
        """
        gold = crawled_companies(self.lake.gold)
        incoming = self._published(self._verdicts(days))
        existing = gold.read(self.spark)
        entity_dates = existing.select(
            "entity", explode(array("dt", "first_dt")).alias("dt")
        ).filter(col("dt").isin(days))
        if entity_dates.join(incoming, ["entity", "dt"], "left_anti").isEmpty():
            gold.upsert(
                _merge_latest_records(
                    existing.join(incoming, "entity", "left_semi"), incoming
                )
            )
        else:
            gold.replace(
                _merge_latest_records(
                    existing.limit(0),
                    self._published(
                        quality_gate_results(self.lake.ops).read(self.spark)
                    ),
                )
            )

    def audit(self, days: list[date]) -> None:
        """Upsert audit records for ``days`` and all later runs. Counts come from gold, so they survive a restart."""
        audit_table = run_audit(self.lake.ops)
        gold = crawled_companies(self.lake.gold).read(self.spark)
        # Safe to collect: one row per run date.
        inserts_by_day = dict(gold.groupBy("first_dt").count().collect())
        days = sorted(
            {
                *days,
                *collect_distinct_dates(
                    audit_table.read(self.spark).filter(col("dt") > days[0]), "dt"
                ),
            }
        )

        def build_counts(day: date) -> Column:
            gold_rows = sum(
                count for first_dt, count in inserts_by_day.items() if first_dt <= day
            )
            return struct(
                lit(inserts_by_day.get(day, 0)).alias("inserted"),
                lit(gold_rows).alias("gold_rows"),
            )

        counts_by_day = map_from_arrays(lit(days), array(*map(build_counts, days)))
        updated_count = when(
            col("published"), col("companies") - col("inserted")
        ).otherwise(0)
        records = (
            self._verdicts(days)
            .withColumn("counts", counts_by_day[col("dt")])
            .select("*", "counts.*")
        )
        audit_table.upsert(records.withColumn("updated", updated_count))

    def _verdicts(self, days: list[date]) -> DataFrame:
        return (
            quality_gate_results(self.lake.ops)
            .read(self.spark)
            .filter(col("dt").isin(days))
        )

    def _published(self, gate_results: DataFrame) -> DataFrame:
        passed_days = collect_distinct_dates(gate_results.filter("published"), "dt")
        cleansed = clean_companies(self.lake.silver, JOB_NAME).read(
            self.spark, passed_days
        )
        return cleansed.withColumn("entity", entity_key(col("company_name")))

    def _fetched_on(self, days: list[date]) -> DataFrame:
        fetched_at = col("fetched_at")
        in_range = (
            (fetched_at >= start_of_day(days[0]))
            & (fetched_at < start_of_next_day(days[-1]))
            if days
            else lit(False)
        )
        return self.pages.filter(in_range & utc_day(fetched_at).isin(days))

    def _fingerprints(self, days: list[date]) -> dict[date, str]:
        """Return each date's input fingerprint: the fetch count and the sum of the fetch ID hashes."""
        fingerprint = concat_ws(
            " ", F.count("*"), F.sum(xxhash64("fetch_id").cast("decimal(20)"))
        )
        daily_fingerprints = (
            self._fetched_on(days).groupBy(utc_day(col("fetched_at"))).agg(fingerprint)
        )
        return dict.fromkeys(days, "0") | dict(daily_fingerprints.collect())


def _merge_latest_records(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each entity's latest record and first-seen date, preferring the incoming record when dates tie."""
    combined = existing.unionByName(incoming, allowMissingColumns=True)
    latest = max_by(
        struct(*incoming.drop("entity").columns), struct("dt", isnull("first_dt"))
    ).alias("latest")
    merged = combined.groupBy("entity").agg(
        latest, F.min(coalesce("first_dt", "dt")).alias("first_dt")
    )
    return merged.select("entity", "latest.*", "first_dt")
