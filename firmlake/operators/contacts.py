"""Clean department contacts and apply opt-out requests."""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    lit,
    map_from_arrays,
    min_by,
    sha2,
    struct,
    unhex,
    when,
)

from firmlake.functions.names import build_email_key, build_phone_key
from firmlake.functions.times import utc_day
from firmlake.operators.skew import salted_join
from firmlake.sources.files import checkpoint_dataframe

CHANNELS = ("email", "phone")


def with_address_keys(df: DataFrame) -> DataFrame:
    """Replace ``email`` and ``phone`` with their normalized match keys."""
    return df.withColumns(
        {"email": build_email_key(col("email")), "phone": build_phone_key(col("phone"))}
    )


def clean_contacts(contacts: DataFrame) -> DataFrame:
    """Deduplicate contacts, normalize their addresses and add the UTC collection date as ``dt``."""
    return with_address_keys(contacts.distinct()).withColumn(
        "dt", utc_day(col("collected_at"))
    )


def exclude_opt_outs(contacts: DataFrame, opt_outs: DataFrame) -> DataFrame:
    """Filter out cleaned contacts whose email or phone is in the opt-out registry."""
    contacts = checkpoint_dataframe(contacts)
    requests = with_address_keys(opt_outs)
    addresses = _explode_addresses(contacts, "contact_id")
    blocked = _explode_addresses(requests).distinct()
    opted_out = salted_join(
        addresses, blocked, ["channel", "address"], ["contact_id"], "left_semi"
    )
    return contacts.join(opted_out, "contact_id", "left_anti")


def address_digests(normalized: DataFrame, secret: str, *cols: str) -> DataFrame:
    """Return one row per non-null address, with its ``channel`` and an HMAC ``digest`` in place of the address."""
    return _explode_addresses(normalized, *cols).select(
        *cols, "channel", _hmac(col("address"), secret).alias("digest")
    )


def pseudonymize_requests(opt_outs: DataFrame, secret: str) -> DataFrame:
    """Replace ``email`` and ``phone`` with HMAC digests of their match keys, so the requests are safe to store."""
    return with_address_keys(opt_outs).withColumns(
        {channel: _hmac(col(channel), secret) for channel in CHANNELS}
    )


def get_earliest_requests(requests: DataFrame) -> DataFrame:
    """Return the earliest ``request`` for each address digest in the output of ``pseudonymize_requests``."""
    addresses = _explode_addresses(
        requests, "requested_at", "request_id"
    ).withColumnRenamed("address", "digest")
    earliest = F.min(struct("requested_at", "request_id")).alias("request")
    return checkpoint_dataframe(addresses.groupBy("channel", "digest").agg(earliest))


def build_removal_records(matches: DataFrame) -> DataFrame:
    """Return each contact's earliest request and matched channel, given digests joined to ``get_earliest_requests``."""
    matches_both = (count("*") == len(CHANNELS)) & (
        F.min("request") == F.max("request")
    )
    earliest = matches.groupBy("contact_id").agg(
        F.min("request").alias("request"),
        when(matches_both, "both")
        .otherwise(min_by("channel", "request"))
        .alias("matched_on"),
    )
    return earliest.select(
        "contact_id", "request.request_id", "request.requested_at", "matched_on"
    )


def _explode_addresses(df: DataFrame, *cols: str) -> DataFrame:
    by_channel = map_from_arrays(lit(list(CHANNELS)), array(*CHANNELS))
    return df.select(*cols, explode(by_channel).alias("channel", "address")).filter(
        col("address").isNotNull()
    )


def _hmac(text: Column, secret: str) -> Column:
    """Compute HMAC-SHA-256 keyed with the secret's SHA-256. An unkeyed hash of a phone number can be brute-forced."""
    key = hashlib.sha256(secret.encode()).digest().ljust(64, b"\0")
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C)
    )
    return sha2(
        concat(outer_key, unhex(sha2(concat(inner_key, text.cast("binary")), 256))), 256
    )
