"""Publish a versioned change feed for the gold layer and sync its updates to customers' CRM accounts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, when

from firmlake.jobs.delivery import DeliveryChannel
from firmlake.operators.changes import (
    to_published_snapshot,
    change_payload,
    diff_snapshots,
    compute_net_changes,
)
from firmlake.operators.skew import salted_join
from firmlake.sources.files import list_names, materialized, touch
from firmlake.sources.lake import Dataset, KeyedTable, Lake

PUBLISHED = """struct<
    row_key: string, corporate_number: string, company_name: string, prefecture_code: string, address: string,
    postal_code: string, industry_code: string, employee_count: int, website_url: string, hiring_intent: double,
    growth_intent: double, funding_intent: double, composite_score: double>"""
ACCOUNT_KEY = ("tenant_id", "crm", "account_id")
ACCOUNT_CHANGE = "tenant_id bigint, crm string, account_id string, company_id string, changed_fields array<string>"


@dataclass(frozen=True)
class ChangeFeed:
    """Change data feed for the gold layer, with versions numbered from 1.

    A version is committed by writing a marker after all of its rows, so consumers never read a partial version.
    """

    gold: str

    def latest_version(self, spark: SparkSession) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return _get_latest_version(spark, self._markers)

    def changes_after(
        self, spark: SparkSession, version: int, through: int | None = None
    ) -> DataFrame:
        """Return net changes after ``version`` up to ``through`` (default: latest), reading only those versions."""
        latest = self.latest_version(spark)
        return compute_net_changes(
            self._rows.read(
                spark, range(version + 1, min(through or latest, latest) + 1)
            )
        )

    def publish(self, scored_dimension: DataFrame) -> int:
        """Commit a new version if the snapshot has changed, and return the latest version."""
        spark = scored_dimension.sparkSession
        version = self.latest_version(spark)
        # Update the state table before diffing rather than after committing, so a failed run cannot cause a stale diff.
        if version > _get_latest_version(spark, self._absorbed):
            self._state.upsert(self._rows.read(spark, [version]))
            touch(spark, f"{self._absorbed}/{version}")
        changes = materialized(
            diff_snapshots(
                self._state.read(spark), to_published_snapshot(scored_dimension)
            )
        )
        if not changes.isEmpty():
            version += 1
            self._rows.replace_days(
                changes.withColumn("version", lit(version)), [version]
            )
            touch(spark, f"{self._markers}/{version}")
        return version

    @property
    def _rows(self) -> Dataset:
        schema = (
            f"company_id string, before {PUBLISHED}, after {PUBLISHED}, version int"
        )
        return Dataset(f"{self.gold}/change_feed/changes", schema, ("version",))

    @property
    def _state(self) -> KeyedTable:
        return KeyedTable(
            f"{self.gold}/change_feed/state",
            f"company_id string, after {PUBLISHED}",
            ("company_id",),
        )

    @property
    def _markers(self) -> str:
        return f"{self.gold}/change_feed/published"

    @property
    def _absorbed(self) -> str:
        return f"{self.gold}/change_feed/absorbed"


def account_refreshes(ops: str) -> Dataset:
    """Return the dataset of refresh decisions per CRM account, partitioned by feed version."""
    schema = f"{ACCOUNT_CHANGE}, action string, payload string, delivery_key string, version int"
    return Dataset(f"{ops}/account_refresh/decisions", schema, ("version",))


def account_review_queue(ops: str) -> Dataset:
    """Return the queue of changes that need review because the account ID matches multiple companies."""
    return Dataset(
        f"{ops}/queues/account_review",
        f"{ACCOUNT_CHANGE}, matches bigint, version int",
        ("version",),
    )


def refresh_accounts(accounts: DataFrame, crm: DeliveryChannel, lake: Lake) -> None:
    """Push company updates from each unsynced version, in order, to the matching resolved ``accounts``.

    The idempotency key combines the version and account key, so retrying a failed run does not resend
    deliveries that were already recorded.
    """
    spark = accounts.sparkSession
    feed = ChangeFeed(lake.gold)
    sync_marker_dir = f"{lake.ops}/account_refresh/synced"
    # Skip version 1, which contains only inserts.
    versions = range(
        max(_get_latest_version(spark, sync_marker_dir), 1) + 1,
        feed.latest_version(spark) + 1,
    )
    accounts = (
        materialized(accounts.drop("company_name").dropna(subset="company_id"))
        if versions
        else accounts
    )
    for version in versions:
        updates = feed.changes_after(spark, version - 1, version).filter(
            col("change_type") == "update"
        )
        is_unique_match = col("matches") == 1
        decision_columns = {
            "action": when(is_unique_match, "push").otherwise("review"),
            "payload": when(is_unique_match, change_payload()),
            "delivery_key": concat_ws("/", lit(version), *ACCOUNT_KEY),
            "version": lit(version),
        }
        affected_accounts = salted_join(
            accounts, updates, ["company_id"], ACCOUNT_KEY, "inner"
        )
        decisions = materialized(affected_accounts.withColumns(decision_columns))
        crm.deliver(
            decisions.filter(is_unique_match).select(
                "delivery_key", *ACCOUNT_KEY, "payload"
            ),
            "delivery_key",
        )
        account_review_queue(lake.ops).replace_days(
            decisions.filter(~is_unique_match), [version]
        )
        account_refreshes(lake.ops).replace_days(decisions, [version])
        touch(spark, f"{sync_marker_dir}/{version}")


def _get_latest_version(spark: SparkSession, markers: str) -> int:
    return max(map(int, list_names(spark, markers)), default=0)
