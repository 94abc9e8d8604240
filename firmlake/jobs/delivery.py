"""Deliver records downstream, persist the outcomes and replay dead letters."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from firmlake.frames import collect_distinct_dates, exclude_existing_keys
from firmlake.operators.delivery import (
    Delivery,
    Receiver,
    RetryPolicy,
    to_messages,
    attempt_delivery,
)
from firmlake.sources.lake import Dataset, KeyedTable

OUTCOMES_SCHEMA = """
    delivery_key string, payload string, error string, attempts int, status string, nominal_delay_s double,
    delay_s double, dt date"""
_SENTINEL_DATE = date(1970, 1, 1)


@dataclass(frozen=True)
class DeliveryChannel:
    """A downstream system and the directory that stores its delivery log.

    ``senders`` is the number of tasks that call the receiver concurrently; by default it depends on the data size.
    """

    folder: str
    receiver: Receiver
    policy: RetryPolicy = RetryPolicy()
    senders: int | None = None

    def outcomes(self, spark: SparkSession) -> DataFrame:
        """Return the latest outcome of every record submitted to this channel."""
        return (
            self._first_outcomes.read(spark)
            .filter(~_is_dead_letter())
            .union(self._letters.read(spark))
        )

    def dead_letters(self, spark: SparkSession) -> DataFrame:
        """Return the records that exhausted their retries and remain undelivered."""
        return (
            self._letters.read(spark)
            .filter(_is_dead_letter())
            .select("delivery_key", "payload", "error", "attempts")
        )

    def deliver(self, records: DataFrame, key: str, day: str | None = None) -> int:
        """Send records whose ``key`` has no recorded outcome, and return the number of pending dead letters.

        ``day`` names a date column that is constant per key and excluded from the payload. When set, only the
        outcome partitions for the records' dates are read, regardless of how much history the channel has.
        """
        spark = records.sparkSession
        messages = to_messages(records, key, keep=[day] if day else [])
        messages = (
            messages.withColumnRenamed(day, "dt")
            if day
            else messages.withColumn("dt", lit(_SENTINEL_DATE))
        )
        days = collect_distinct_dates(records, day) if day else [_SENTINEL_DATE]
        unsent = exclude_existing_keys(
            messages, self._first_outcomes.read(spark, days), ["delivery_key"]
        )
        self._first_outcomes.append(self._attempt(unsent))
        # Read outcomes back from storage so a retry also records the dead letters of a call that failed here.
        failed = self._first_outcomes.read(spark, days).filter(_is_dead_letter())
        self._letters.upsert(
            exclude_existing_keys(failed, self._letters.read(spark), ["delivery_key"])
        )
        return self.dead_letters(spark).count()

    def replay(self, spark: SparkSession) -> int:
        """Retry every dead letter with a fresh retry budget, and return the number still pending."""
        pending = self._letters.read(spark).filter(_is_dead_letter())
        self._letters.upsert(
            self._attempt(pending.select("delivery_key", "payload", "attempts", "dt"))
        )
        return self.dead_letters(spark).count()

    @property
    def _first_outcomes(self) -> Dataset:
        return Dataset(
            f"{self.folder}/outcomes", OUTCOMES_SCHEMA, ("dt",), gather=False
        )

    @property
    def _letters(self) -> KeyedTable:
        """Table holding the latest outcome of every record that has ever been dead-lettered."""
        return KeyedTable(
            f"{self.folder}/dead_letters", OUTCOMES_SCHEMA, ("delivery_key",)
        )

    def _attempt(self, messages: DataFrame) -> DataFrame:
        partitioned = (
            messages.repartition(self.senders, "delivery_key")
            if self.senders
            else messages
        )
        return attempt_delivery(partitioned, self.receiver, self.policy)


def create_dry_run_channel(folder: str) -> DeliveryChannel:
    """Create a channel that makes no external calls and accepts every record on the first attempt."""
    return DeliveryChannel(folder, lambda delivery: None)


def create_outage_simulation_channel(folder: str) -> DeliveryChannel:
    """Create a channel that simulates an outage. It makes no external calls and records delays without sleeping."""
    return DeliveryChannel(
        folder, overloaded_receiver, RetryPolicy(wait=lambda seconds: None)
    )


def overloaded_receiver(delivery: Delivery) -> None:
    """Simulate overload: of every 50 consecutive numeric keys, 39 succeed at once and the rest fail 1-11 times first."""
    if delivery.attempt <= int(delivery.key) % 50 - 38:
        raise ConnectionError("receiver busy")


def _is_dead_letter() -> Column:
    return col("status") == "dead_letter"
