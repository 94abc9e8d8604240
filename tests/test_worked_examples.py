"""Small test cases with hand-calculated expected results, independent of both the code and its SQL."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from firmlake.plans import companies, deals, intent, signals
from firmlake.sources.tables import SCHEMAS, table_path
from tests.support import make_arrow_table, at, values

ONE, TWO = "0000000000001", "0000000000002"


@pytest.fixture
def folder(tmp_path):
    def write_tables(**rows_by_table):
        for name, schema in SCHEMAS.items():
            pq.write_table(
                make_arrow_table(schema, rows_by_table.get(name, [])),
                table_path(tmp_path, name),
            )
        return str(tmp_path)

    return write_tables


def record(record_id, name, corporate_number=None, updated_at=None, **extra_fields):
    base_fields = {
        "record_id": record_id,
        "company_name": name,
        "corporate_number": corporate_number,
    }
    return {**base_fields, "updated_at": updated_at and at(updated_at), **extra_fields}


def activity(
    activity_id, company, activity_type, event_time, arrived=None, **extra_fields
):
    base_fields = {
        "activity_id": activity_id,
        "company_id": company,
        "activity_type": activity_type,
    }
    return {
        **base_fields,
        "activity_date": at(event_time),
        "created_at": at(arrived or event_time),
        **extra_fields,
    }


def test_deal_features_exclude_data_arriving_on_or_after_deal_date(spark, folder):
    deal = {
        "event_id": 1,
        "tenant_id": 1,
        "crm": "hubspot",
        "object_type": "deal",
        "object_id": 1,
        "account_id": "h",
    }
    headcounts = {
        date(2025, 5, 9): 100,
        date(2025, 5, 10): 1,
        date(2026, 5, 9): 125,
        date(2026, 5, 10): 900,
    }
    data_dir = folder(
        companies=[{"company_id": "c", "hubspot_company_id": "h"}],
        crm_events=[{**deal, "occurred_at": at("05-10T00:30")}],
        activities=[
            activity(
                "known in time", "c", "funding", "05-01", arrived="05-09T23:59:59"
            ),
            activity(
                "dated before but learnt after",
                "c",
                "funding",
                "05-01",
                arrived="05-10",
            ),
            activity("announced ahead", "c", "job_posting", "05-10", arrived="05-01"),
            activity("29 days old", "c", "news", "04-10"),
            activity("30 days old", "c", "news", "04-09T23:59"),
        ],
        headcounts=[("c", *observation) for observation in headcounts.items()],
    )
    # 0.30 * (0.25 / 0.5) + 0.25 * (1 / 2) + 0.10 * (1 / 10)
    assert values(deals.deal_feature_store(spark, data_dir))[0][4:] == (
        date(2026, 5, 9),
        0,
        0,
        1,
        1,
        0.25,
        0.285,
    )


def test_enrichment_overwrites_attributes_only_with_non_null_values(spark, folder):
    original_attributes = [("region", "old"), ("a", None)]
    full_row = record(
        1,
        " ㈱ＡＢＣ株式会社　",
        "１2-3",
        prefecture="大阪府",
        employee_count=300,
        attributes=original_attributes,
    )
    sparse_row = record(
        2,
        "有限会社森",
        "none",
        prefecture="",
        address="\t港区 ",
        attributes=original_attributes,
    )
    enriched_attributes = [
        ("a", None),
        ("region", "kansai"),
        ("size_segment", "enterprise"),
    ]
    assert values(
        companies.company_enrichment(
            spark, folder(company_records=[full_row, full_row, sparse_row])
        )
    ) == [
        (1, "ABC", "１23", None, "enterprise", "kansai", enriched_attributes),
        (2, "有限会社森", "", "港区", None, None, original_attributes[::-1]),
    ]


def test_transitive_name_and_number_matches_form_one_cluster_and_golden_record(
    spark, folder
):
    linked_rows = [
        record(
            1,
            "Aozora",
            ONE,
            "01-01",
            prefecture_code="13",
            address="港区",
            employee_count=5,
        ),
        record(2, "株式会社AOZORA", TWO, "01-03", prefecture_code="13"),
        record(3, "別名", "0-0000-0000-0002", "01-02", employee_count=9),
    ]
    data_dir = folder(
        company_records=[
            *linked_rows,
            record(4, "Aozora", prefecture_code="27"),
            record(5, "Aozora"),
        ]
    )
    expected_clusters = [
        (1, 1, 3, 2, 2),
        (2, 1, 3, 2, 2),
        (3, 1, 3, 2, 2),
        (4, 4, 1, 4, 0),
        (5, 5, 1, 5, 0),
    ]
    assert values(companies.entity_clusters(spark, data_dir)) == expected_clusters
    golden_rows = values(
        companies.golden_records(spark, data_dir),
        "company_name",
        "address",
        "employee_count",
    )
    assert golden_rows == [
        ("Aozora", None, None),
        ("Aozora", None, None),
        ("株式会社AOZORA", "港区", 9),
    ]


def test_change_history_creates_version_only_when_value_changes(spark, folder):
    name_updates = [
        ("青空", "01-01"),
        ("株式会社青空 ", "01-02"),
        ("誤記", "01-03"),
        ("星野", "01-03"),
        ("青空", "01-04"),
    ]
    data_dir = folder(
        company_records=[
            record(i, name, ONE, day) for i, (name, day) in enumerate(name_updates)
        ]
    )
    history = (
        companies.company_change_history(spark, data_dir)
        .toArrow()
        .sort_by("version")
        .to_pydict()
    )
    assert (history["version"], history["record_id"]) == ([1, 2, 3], [0, 3, 4])
    assert history["valid_to"] == [at("01-03"), at("01-04"), None]


def test_tied_scores_share_rank_in_intent_mart_but_not_in_top_prospects(spark, folder):
    prefectures = {"a": "27", "b": "13", "c": "13", "d": None}
    data_dir = folder(
        companies=[
            {"company_id": company_id, "prefecture_code": code}
            for company_id, code in prefectures.items()
        ],
        code_lists=[("13", "prefecture", "東京都", None)],
        activities=[
            activity("1", "b", "funding", "06-01"),
            activity("2", "c", "funding", "06-02"),
            activity("3", "a", "news", "06-30T23:59"),
            activity("4", "a", "funding", "07-01"),
            activity("5", "d", "ir_filing", "06-01"),
        ],
    )
    mart = values(
        intent.intent_mart(spark, data_dir),
        "company_id",
        "prefecture_name",
        "overall_rank",
        "prefecture_rank",
    )
    assert mart == [
        ("a", None, 3, 1),
        ("b", "東京都", 1, 1),
        ("c", "東京都", 1, 1),
        ("d", None, 4, 1),
    ]
    prospects = values(
        intent.top_prospects(spark, data_dir),
        "prospect_rank",
        "company_id",
        "composite_score",
        "signal_type",
    )
    assert prospects[:2] == [(1, "b", 0.125, "funding"), (2, "c", 0.125, "funding")]
    assert prospects[2:] == [(3, "a", 0.01, "news"), (4, "d", 0.0, None)]


def test_aggregates_only_correctly_typed_payload_fields(spark, folder):
    rounds = [
        '{"amount_jpy": 5, "investors": ["b", "B", 1]}',
        '{"amount_jpy": "7", "investors": ["b"]}',
    ]
    rounds.append('{"round": "cut short"')
    postings = [
        '{"role": "営業", "openings": 3, "salary_jpy": {"min": 4, "max": 8}}',
        '{"role": "営業", "openings": -2}',
    ]
    payloads = [("funding", payload) for payload in rounds] + [
        ("job_posting", payload) for payload in postings
    ]
    rows = [
        activity(str(i), "c", kind, f"06-0{i + 1}", raw_payload=payload)
        for i, (kind, payload) in enumerate(payloads)
    ]
    data_dir = folder(activities=rows * 2)
    assert values(signals.funding_history(spark, data_dir)) == [
        ("c", 3, 1, 5, ["B", "b"], None)
    ]
    assert values(signals.hiring_demand(spark, data_dir)) == [
        (date(2026, 6, 1), "営業", 2, 1, 4, 6.0)
    ]
