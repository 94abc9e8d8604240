"""Tests for jobs downstream of the company master: change feed, account refresh, rematching, merging and features."""

import json

import pytest
from pyspark.sql.functions import lit

from firmlake.jobs import changes, leads, merging
from firmlake.jobs.companies import company_dimension
from firmlake.jobs.delivery import DeliveryChannel, create_dry_run_channel
from firmlake.operators.dimension import initialize_dimension
from firmlake.operators.intent import SCORES
from firmlake.operators.leads import COMPANY_ATTRIBUTES, LeadMatcher
from firmlake.operators.merging import find_merges
from firmlake.plans.research import ai_feature_generation
from firmlake.plans.research_sql import FEATURES_FROM_CLEAN_TABLES
from firmlake.sources import tables as schemas
from firmlake.sources.lake import Dataset
from tests.support import DAY, assert_same_rows, at, make_df, run_sql, values

ONE, TWO, THREE = (f"{n:013}" for n in (1, 2, 3))


def company(company_id, name, corporate_number=None, updated="01-01", prefecture="13"):
    identity = {
        "company_id": company_id,
        "company_name": name,
        "corporate_number": corporate_number,
    }
    return {**identity, "prefecture_code": prefecture, "updated_at": at(updated)}


def scored(spark, *rows):
    return initialize_dimension(make_df(spark, schemas.COMPANIES, rows)).withColumns(
        dict.fromkeys(SCORES, lit(0.0))
    )


def stop(*_):
    raise InterruptedError


def test_change_feed_publishes_atomically_and_returns_net_changes(
    spark, lake, monkeypatch
):
    feed = changes.ChangeFeed(lake.gold)
    assert feed.publish(scored(spark, company("a", "A"), company("b", "B"))) == 1
    updated_df = scored(
        spark, company("a", "A2"), company("b", "B", updated="02-02"), company("c", "C")
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(changes, "touch", lambda _, path: "published" in path and stop())
        feed.publish(updated_df)
    assert feed.changes_after(spark, 1).isEmpty()
    assert feed.publish(updated_df) == feed.publish(updated_df) == 2
    assert values(feed.changes_after(spark, 1), "company_id", "change_type") == [
        ("a", "update"),
        ("c", "insert"),
    ]

    feed.publish(
        scored(
            spark,
            company("a", "A"),
            company("b", "B", prefecture=None),
            company("c", "C2"),
        )
    )
    net_changes = values(
        feed.changes_after(spark, 1), "company_name", "change_type", "changed_fields"
    )
    assert net_changes == [
        ("B", "update", ["prefecture_code"]),
        ("C2", "insert", ["company_name", "prefecture_code", *SCORES]),
    ]


def test_account_refresh_delivers_each_change_once_per_tenant(spark, lake, tmp_path):
    def receiver(delivery):
        with (tmp_path / "sent").open("a") as log:
            log.write(delivery.payload + "\n")

    account_rows = [
        (1, "hubspot", "x", 1, "a"),
        (2, "hubspot", "x", 1, "a"),
        (1, "hubspot", "y", 2, "a"),
    ]
    account_rows.append((1, "hubspot", "z", 0, None))
    accounts_df = make_df(
        spark,
        "tenant_id bigint, crm string, account_id string, matches bigint, company_id string",
        account_rows,
    )
    for name in ("A", 'A "2"', 'A "2"'):
        changes.ChangeFeed(lake.gold).publish(scored(spark, company("a", name)))
        changes.refresh_accounts(
            accounts_df, DeliveryChannel(f"{lake.ops}/crm", receiver), lake
        )
    messages = map(json.loads, (tmp_path / "sent").read_text().splitlines())
    sent = sorted((message["tenant_id"], message["payload"]) for message in messages)
    assert sent == [
        (tenant, '{"company_id":"a","company_name":"A \\"2\\""}') for tenant in (1, 2)
    ]
    assert values(changes.account_review_queue(lake.ops).read(spark), "account_id") == [
        "y"
    ]


def test_rematched_leads_are_in_at_most_one_queue_after_restart(
    spark, lake, monkeypatch
):
    schema = f"{leads.LEAD_EVENT_SCHEMA}, company_name string, corporate_number string, prefecture_code string"
    lead_inputs = [
        ("青空物流", None),
        ("星野製作所", None),
        (None, ONE),
        ("緑川商店", None),
        ("誰でもない", None),
    ]
    events_df = make_df(
        spark,
        schema,
        [(1, n, n, *fields, "13") for n, fields in enumerate(lead_inputs)],
    )
    events_df = events_df.withColumns({"website_url": lit(""), "dt": lit(DAY)})
    master_df = scored(spark, company("a", "青空物流"), company("d", "緑川商店"))
    channel = create_dry_run_channel(f"{lake.ops}/crm")
    leads.route_leads(
        events_df,
        LeadMatcher(master_df),
        master_df.select("company_id", *COMPANY_ATTRIBUTES),
        channel,
        lake,
    )
    updated_companies = (
        company("a", "改名後", ONE),
        company("b", "星野製作所"),
        company("c", "緑川商店"),
        company("d", "緑川商店"),
    )
    company_dimension(lake.gold).replace(scored(spark, *updated_companies))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Dataset, "remove", stop)
        leads.rematch_leads(spark, channel, lake)
    assert values(leads.rematch_leads(spark, channel, lake), "lead_id") == [0, 1, 3, 4]
    assert values(leads.crawl_queue(lake.ops).read(spark), "lead_id") == [0, 4]
    assert values(
        leads.review_queue(lake.ops).read(spark), "lead_id", "company_id"
    ) == [(1, "b"), (3, "c")]
    assert values(
        leads.lead_states(lake.silver).read(spark).filter("action = 'push'"), "lead_id"
    ) == [2]
    assert values(channel.outcomes(spark), "delivery_key", "attempts") == [("2", 1)]


def test_merging_duplicate_companies_remaps_child_rows_without_collapsing_them(
    spark, lake
):
    master_rows = [
        company("a", "旧名", ONE),
        company("b", "青空", ONE, "01-02"),
        company("c", "株式会社青空", "", "03-03"),
        company("d", "青空", prefecture="27"),
        *(
            company(company_id, "星野", number)
            for company_id, number in zip("efg", (TWO, THREE, None))
        ),
        *(company(company_id, "") for company_id in "hi"),
    ]
    headcounts_df = make_df(
        spark, schemas.HEADCOUNTS, [(company_id, DAY, 5) for company_id in "aabc?"]
    )
    for _ in range(2):
        merging.merge_company_master(
            make_df(spark, schemas.COMPANIES, master_rows),
            lake,
            headcounts=headcounts_df,
        )
    assert values(
        merging.merge_audit_log(lake.ops).read(spark), "company_id", "survivor_id"
    ) == [("a", "b"), ("c", "b")]
    assert values(
        merging.merged_table(lake.gold, "headcounts").read(spark), "company_id"
    ) == list("?bbb")
    merged_df = merging.merged_table(lake.gold, "companies").read(spark)
    assert (
        values(merged_df, "company_id") == list("bdefghi")
        and find_merges(merged_df).isEmpty()
    )


def test_feature_generation_matches_reference_sql_and_is_idempotent(
    spark, tables, lake
):
    first_run, second_run = (
        ai_feature_generation(spark, tables, lake.root).toArrow() for _ in range(2)
    )
    assert first_run["summary_text"].null_count == 0
    assert_same_rows(
        first_run.drop("summary_text"), run_sql(tables, FEATURES_FROM_CLEAN_TABLES)
    )
    assert_same_rows(second_run, first_run)
