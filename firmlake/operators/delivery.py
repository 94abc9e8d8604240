"""Deliver rows to a downstream system from the executors, with bounded retries."""

import heapq
import time
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from firmlake.functions.json_values import to_json_object


class Delivery(NamedTuple):
    """A single delivery attempt. Spark may rerun a task, so receivers should treat ``key`` as an idempotency key."""

    key: str
    payload: str
    attempt: int


# Returns normally to accept a delivery, or raises to reject it.
Receiver = Callable[[Delivery], object]


@dataclass(frozen=True)
class RetryPolicy:
    """Retry settings: maximum attempts, retryable exceptions, backoff delays and the sleep function."""

    max_attempts: int = 5
    base_delay_s: float = 1.0
    max_delay_s: float = 60.0
    jitter: bool = True
    retry_on: tuple[type[Exception], ...] = (Exception,)
    wait: Callable[[float], object] = time.sleep

    def nominal_delay(self, failures: int) -> float:
        """Return the exponential backoff in seconds for the given failure count, capped at ``max_delay_s``."""
        return float(
            min(self.max_delay_s, self.base_delay_s * 2.0 ** min(failures - 1, 1000))
        )

    def jitter_factor(self, delivery: Delivery) -> float:
        """Return a jitter multiplier from 0.5 to 1. It is hash-based, so it is deterministic across task reruns."""
        hash_fraction = (
            zlib.crc32(f"{delivery.attempt}:{delivery.key}".encode()) / 2**32
        )
        return (1 + hash_fraction) / 2 if self.jitter else 1.0


def to_messages(
    records: DataFrame, key_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Build one message per key with zero attempts. All columns except ``keep`` are serialized into the payload."""
    payload = to_json_object(*records.drop(*keep).columns).alias("payload")
    delivery_key = col(key_col).cast("string").alias("delivery_key")
    return records.dropDuplicates([key_col]).select(
        delivery_key, payload, lit(0).alias("attempts"), *keep
    )


def attempt_delivery(
    messages: DataFrame, receiver: Receiver, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Send each message until it is ``delivered`` or a ``dead_letter``, incrementing its existing attempt count.

    Adds the ``status``, the last ``error`` and the total delays before and after jitter. Only dead letters keep
    their payload. The receiver is called whenever the result is evaluated, so write it once and read it back.
    """

    def deliver_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            _deliver_batch(rows, receiver, policy)
            yield pa.RecordBatch.from_pylist(rows, batch.schema)

    null_string = lit(None).cast("string")
    defaults = {
        "status": null_string,
        "error": null_string,
        "nominal_delay_s": lit(0.0),
        "delay_s": lit(0.0),
    }
    pending = messages.withColumns(defaults)
    return pending.mapInArrow(deliver_partition, pending.schema)


def _deliver_batch(
    messages: list[dict], receiver: Receiver, policy: RetryPolicy
) -> None:
    """Deliver a batch of messages and record each outcome in place.

    Attempts run in order of due time, so backoffs overlap: the batch waits for the longest total
    backoff of any one message rather than the sum across all messages.
    """
    attempt_queue = [(0.0, index, 1) for index in range(len(messages))]
    total_wait = 0.0
    while attempt_queue:
        due_time, index, attempt = heapq.heappop(attempt_queue)
        if due_time > total_wait:
            policy.wait(due_time - total_wait)
            total_wait = due_time
        message = messages[index]
        message["attempts"] += 1
        delivery = Delivery(
            message["delivery_key"], message["payload"], message["attempts"]
        )
        try:
            receiver(delivery)
        except Exception as exc:
            if attempt >= policy.max_attempts or not isinstance(exc, policy.retry_on):
                message.update(status="dead_letter", error=str(exc))
                continue
            nominal_delay = policy.nominal_delay(attempt)
            delay = nominal_delay * policy.jitter_factor(delivery)
            message["nominal_delay_s"] += nominal_delay
            message["delay_s"] += delay
            heapq.heappush(attempt_queue, (due_time + delay, index, attempt + 1))
        else:
            message.update(status="delivered", payload=None)
