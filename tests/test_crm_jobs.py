"""Tests for the deal and contact storage jobs. All email addresses and phone numbers are synthetic."""

import hashlib
import hmac
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from firmlake.jobs import contacts, crm
from firmlake.plans.streams import stream_opt_outs
from firmlake.sources import tables as schemas
from firmlake.sources.lake import Dataset
from tests.support import at, make_df, values


def make_deal_event(event_id, occurred_at, tenant=1, **fields):
    envelope = {
        "event_id": event_id,
        "tenant_id": tenant,
        "crm": "hubspot",
        "object_type": "deal",
        "object_id": 7,
    }
    return {**envelope, "occurred_at": at(occurred_at), **fields}


def test_merge_deals_handles_late_and_duplicate_events(spark, lake):
    companies_df = make_df(
        spark, schemas.COMPANIES, [{"company_id": "c", "hubspot_company_id": "h"}]
    )
    won_event = make_deal_event(2, "05-02", stage="WON")
    batches = [
        [won_event, make_deal_event(9, "05-01", tenant=2, stage="lost")],
        [
            won_event,
            make_deal_event(
                1, "04-01", stage="proposal", amount_jpy=100, account_id="h"
            ),
        ],
    ]
    for events in batches:
        crm.merge_deals(
            make_df(spark, schemas.CRM_EVENTS, events), companies_df, lake.silver
        )
    deals = crm.stored_deals(lake.silver)
    columns = "tenant_id", "outcome", "amount_jpy", "company_id", "event_count"
    assert values(deals.read(spark), *columns) == [
        (1, "won", 100, "c", 2),
        (2, "lost", None, None, 1),
    ]

    reopened_event = make_deal_event(3, "06-01", stage="proposal")
    crm.merge_deals(
        make_df(spark, schemas.CRM_EVENTS, [reopened_event]), companies_df, lake.silver
    )
    assert values(
        deals.read(spark).filter("tenant_id = 1"), "outcome", "closed_at"
    ) == [("open", None)]


def test_republish_removes_opted_out_contact_from_all_files(spark, lake):
    rows = [
        (1, "c", None, "Gone@x.example", None, at("06-01")),
        (2, "c", None, "stays@x.example", "", at("06-02")),
    ]
    for requests in ([], [(1, " ｇｏｎｅ@X.example", "", at("06-03"))]):
        opt_outs_df = make_df(spark, schemas.OPT_OUTS, requests)
        contacts.publish_contacts(
            make_df(spark, schemas.CONTACTS, rows), opt_outs_df, lake
        )
    files = Path(lake.root).rglob("*.parquet")
    assert [
        email for file in files for email in pq.read_table(file)["email"].to_pylist()
    ] == ["stays@x.example"]


def make_contacts_df(spark, *contact_ids):
    return make_df(
        spark,
        schemas.CONTACTS,
        [(n, "c", None, None, f"03{n}", at("06-01")) for n in contact_ids],
    )


def make_opt_out_df(spark, contact_id):
    return make_df(
        spark, schemas.OPT_OUTS, [(contact_id, None, f"03-{contact_id}", at("06-20"))]
    )


def test_purge_recovers_from_interrupted_rewrite_without_data_loss(
    spark, lake, monkeypatch
):
    def clear_partitions_then_fail(
        dataset, rows, days, replace_days=Dataset.replace_days
    ):
        replace_days(dataset, rows.limit(0), days)
        raise InterruptedError

    contacts.publish_contacts(make_contacts_df(spark, 1, 2, 3), None, lake)
    purge = contacts.ContactPurge(spark, lake)
    published = contacts.published_contacts(lake.silver)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Dataset, "replace_days", clear_partitions_then_fail)
        purge(make_opt_out_df(spark, 1))
    assert published.read(spark).isEmpty()
    purge(make_opt_out_df(spark, 1))
    assert values(published.read(spark), "contact_id") == [2, 3]

    contacts.publish_contacts(make_contacts_df(spark, 1, 2, 4), None, lake)
    purge(make_opt_out_df(spark, 4))
    assert values(published.read(spark), "contact_id") == [2]


def test_purge_reads_only_matching_buckets_and_stores_hmac_digests(spark, lake):
    contacts.publish_contacts(make_contacts_df(spark, *range(40)), None, lake)
    # The secret is a dummy value, and the files written below are deliberately corrupt.
    purge = contacts.ContactPurge(spark, lake, "made up", buckets=4)
    index = contacts.address_index(lake.ops)
    purge(make_opt_out_df(spark, 99))
    (target_bucket,) = values(index.read(spark).filter("contact_id = 7"), "bucket")
    for bucket in set("0123") - {target_bucket}:
        Path(index.path, f"bucket={bucket}", "broken.parquet").write_text("not parquet")
    purge(make_opt_out_df(spark, 7))
    digest = hmac.new(hashlib.sha256(b"made up").digest(), b"037", "sha256").hexdigest()
    assert values(contacts.removed_digests(lake.ops).read(spark)) == [
        (7, "phone", digest)
    ]


def test_purged_contacts_stay_removed_when_success_markers_are_disabled(
    spark, tables, lake
):
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        for _ in range(2):
            removed_ids = set(
                values(stream_opt_outs(spark, tables, lake.root), "contact_id")
            )
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    all_ids = set(values(schemas.read_table(spark, tables, "contacts"), "contact_id"))
    published_df = contacts.published_contacts(lake.silver).read(spark)
    assert removed_ids and values(published_df, "contact_id") == sorted(
        all_ids - removed_ids
    )


@pytest.mark.parametrize("files", [1, 3])
def test_opt_out_replay_leaves_no_opted_out_emails_in_lake(
    spark, lake, tmp_path, files
):
    contact_rows = [
        (n, "c", None, f"{n}@x.example", None, at("06-01")) for n in (1, 2, 3, 4)
    ]
    contacts.publish_contacts(
        make_df(spark, schemas.CONTACTS, contact_rows), None, lake
    )
    published = contacts.published_contacts(lake.silver)
    opted_out = [f"{n}@x.example" for n in (1, 2, 3)]
    opt_outs_df = make_df(
        spark,
        schemas.OPT_OUTS,
        [(n, email, None, at("06-20")) for n, email in enumerate(opted_out)],
    )
    opt_outs_df.coalesce(1).write.option("maxRecordsPerFile", 3 // files).parquet(
        str(tmp_path / "opt_outs.parquet")
    )
    assert values(stream_opt_outs(spark, str(tmp_path), lake.root), "contact_id") == [
        1,
        2,
        3,
    ]
    assert values(published.read(spark), "contact_id") == [4]
    lake_contents = str(
        [
            pq.ParquetFile(file).read().to_pylist()
            for file in Path(lake.root).rglob("*.parquet")
        ]
    )
    assert not [email for email in opted_out if email in lake_contents]
