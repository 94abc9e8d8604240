"""Publish contacts and purge those who opt out."""

import secrets
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from firmlake.frames import collect_distinct_dates
from firmlake.operators.contacts import (
    address_digests,
    clean_contacts,
    get_earliest_requests,
    build_removal_records,
    pseudonymize_requests,
    exclude_opt_outs,
)
from firmlake.operators.ordering import top_per_key
from firmlake.operators.skew import lookup_join
from firmlake.sources.files import materialized, read_marker, write_marker
from firmlake.sources.lake import Dataset, KeyedTable, Lake

CONTACTS_SCHEMA = "contact_id bigint, company_id string, department string, email string, phone string, dt date"
DIGESTS_SCHEMA = "contact_id bigint, channel string, digest string"
INDEX_BUCKETS = 32


def published_contacts(silver: str) -> Dataset:
    """Return the dataset of contacts eligible for outreach, partitioned by collection date."""
    return Dataset(f"{silver}/contacts", CONTACTS_SCHEMA, ("dt",))


def contact_removals(ops: str) -> KeyedTable:
    """Return the compliance table mapping each removed contact to its opt-out request. It stores no addresses."""
    schema = "contact_id bigint, request_id bigint, requested_at timestamp, matched_on string"
    return KeyedTable(f"{ops}/compliance/contact_removals", schema, ("contact_id",))


def removed_digests(ops: str) -> Dataset:
    """Return the dataset of removed contacts' address digests, used to match earlier requests that arrive late."""
    return Dataset(f"{ops}/compliance/removed_digests", DIGESTS_SCHEMA)


def address_index(ops: str) -> Dataset:
    """Return the index mapping address digests to contact IDs and partition dates, bucketed by digest."""
    return Dataset(
        f"{ops}/compliance/address_index",
        f"{DIGESTS_SCHEMA}, dt date, bucket string",
        ("bucket",),
        ("digest",),
    )


def get_contacts_version(spark: SparkSession, lake: Lake) -> str:
    """Return a version token that changes on every publish, or an empty string until the first one completes."""
    return read_marker(spark, _version_marker_path(published_contacts(lake.silver)))


def publish_contacts(
    contacts: DataFrame, opt_outs: DataFrame | None, lake: Lake
) -> None:
    """Overwrite the published contacts, excluding any in the opt-out registry or the removals table."""
    spark = contacts.sparkSession
    target = published_contacts(lake.silver)
    cleansed = (
        clean_contacts(contacts)
        if opt_outs is None
        else exclude_opt_outs(clean_contacts(contacts), opt_outs)
    )
    removals = contact_removals(lake.ops).read(spark).select("contact_id", "request_id")
    target.overwrite(
        cleansed.join(removals, "contact_id", "left").filter(col("request_id").isNull())
    )
    write_marker(spark, _version_marker_path(target), uuid4().hex)


class ContactPurge:
    """Deletes contacts that match opt-out requests, reading only the relevant index buckets and date partitions.

    Digests are keyed with ``secret``, which must not change for the lifetime of the lake. If omitted, a secret is
    generated once and stored in ``ops/secrets``; restrict that directory more tightly than the compliance tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        lake: Lake,
        secret: str | None = None,
        buckets: int = INDEX_BUCKETS,
    ):
        self.spark = spark
        self.lake = lake
        self.buckets = buckets
        self.contacts = published_contacts(lake.silver)
        self.index = address_index(lake.ops)
        secret_path = f"{lake.ops}/secrets/address_digests"
        if not secret and not read_marker(spark, secret_path):
            write_marker(spark, secret_path, secrets.token_hex())
        self.secret = secret or read_marker(spark, secret_path)

    def __call__(self, opt_outs: DataFrame) -> None:
        """Apply opt-out requests that contain plaintext addresses."""
        self.apply_sealed(self.seal(opt_outs))

    def seal(self, opt_outs: DataFrame) -> DataFrame:
        """Pseudonymize requests by replacing their addresses with digests keyed with this lake's secret."""
        return pseudonymize_requests(opt_outs, self.secret)

    def apply_sealed(self, pseudonymized_requests: DataFrame) -> None:
        """Apply pseudonymized requests. Removals are recorded before deletion, so a retry loses no audit records."""
        spark = self.spark
        removals = contact_removals(self.lake.ops)
        self.contacts.recover(spark)
        self._refresh_index()
        requests = get_earliest_requests(pseudonymized_requests)
        entries = self.index.read(
            spark, collect_distinct_dates(requests, self._bucket())
        )
        matches = materialized(
            lookup_join(
                entries, requests, ["channel", "digest"], ["contact_id"], "inner"
            )
        )
        to_delete = self.contacts.read(
            spark, collect_distinct_dates(matches, "dt")
        ).join(matches, "contact_id", "left_semi")
        to_delete = materialized(
            address_digests(to_delete, self.secret, "contact_id", "dt")
        )
        removed_digests(self.lake.ops).append(to_delete)

        new_removals = build_removal_records(matches)
        candidates = new_removals.unionByName(
            removals.read(spark).join(matches, "contact_id", "left_semi")
        )
        removals.upsert(
            top_per_key(candidates, ["contact_id"], ["requested_at", "request_id"])
        )
        self.contacts.remove(to_delete, ["contact_id"])

    def _refresh_index(self) -> None:
        """Rebuild the index if the contacts version or bucket count changed, retaining entries for removed contacts."""
        index_version = (
            f"{get_contacts_version(self.spark, self.lake)} in {self.buckets}"
        )
        if read_marker(self.spark, _version_marker_path(self.index)) != index_version:
            active_digests = address_digests(
                self.contacts.read(self.spark), self.secret, "contact_id", "dt"
            )
            entries = active_digests.unionByName(
                removed_digests(self.lake.ops).read(self.spark),
                allowMissingColumns=True,
            )
            entries = entries.groupBy("contact_id", "channel", "digest").agg(
                F.max("dt").alias("dt")
            )
            self.index.overwrite(entries.withColumn("bucket", self._bucket()))
            write_marker(self.spark, _version_marker_path(self.index), index_version)

    def _bucket(self) -> Column:
        return pmod(xxhash64("digest"), lit(self.buckets)).cast("string")


def _version_marker_path(dataset: Dataset) -> str:
    """Return a marker path inside the dataset, so the marker is absent until an overwrite has completed."""
    return f"{dataset.path}/_edition"
