"""Tests for the serving store, using a SQLite backend."""

import sqlite3
from contextlib import closing

import pytest

from firmlake.jobs.serving import publish, rejected_rows
from firmlake.operators.constraints import conform_to_schema
from firmlake.sources import serving
from firmlake.sources import tables as schemas
from tests.support import DAY, at, make_df, values


@pytest.fixture
def store(lake):
    return serving.ServingStore.sqlite(f"{lake.ops}/serving.db")


def company(company_id, corporate_number=None, name="A", created_at="01-01"):
    base_fields = {
        "company_id": company_id,
        "corporate_number": corporate_number,
        "company_name": name,
    }
    return {**base_fields, "created_at": at(created_at), "updated_at": at(created_at)}


def activity(activity_id, company_id, payload=None):
    base_fields = {
        "activity_id": activity_id,
        "company_id": company_id,
        "activity_type": "news",
    }
    return {
        **base_fields,
        "activity_date": at("06-01"),
        "created_at": at("06-01"),
        "raw_payload": payload,
    }


def query_store(store, statement):
    with closing(store.connect()) as connection:
        return connection.execute(statement).fetchall()


def read_reject_reasons(spark, lake, table):
    return values(rejected_rows(lake.ops, table).read(spark), "row_id", "reject_reason")


def test_publish_rejects_constraint_violations_and_is_idempotent(spark, lake, store):
    companies_df = make_df(
        spark,
        schemas.COMPANIES,
        [company("a", "1", "長" * 501), company("b", "1"), company("c", "1")],
    )
    activities_df = make_df(
        spark,
        schemas.ACTIVITIES,
        [activity("1", "b"), activity("2", "c"), activity("3", "b", "{")] * 2,
    )
    for _ in range(2):
        report_df = publish(store, lake.ops, companies_df, activities=activities_df)
        assert values(report_df) == [("activities", 3, 1, 2), ("companies", 3, 1, 2)]
    expected_rejections = [
        ("a", "too_long: company_name"),
        ("c", "duplicate: corporate_number"),
    ]
    assert read_reject_reasons(spark, lake, serving.COMPANIES) == expected_rejections
    assert read_reject_reasons(spark, lake, serving.ACTIVITIES) == [
        ("2", "unknown: company_id"),
        ("3", "not_json: raw_payload"),
    ]
    with pytest.raises(sqlite3.IntegrityError, match="FOREIGN KEY"):
        query_store(store, "UPDATE activities SET company_id = 'nobody'")


def test_publish_upserts_rows_and_handles_database_constraint_errors(
    spark, lake, store
):
    publish(
        store,
        lake.ops,
        make_df(spark, schemas.COMPANIES, [company("a", "1"), company("b", "2")]),
    )
    updates_df = make_df(
        spark,
        schemas.COMPANIES,
        [company("a", "1", "新", "02-01"), company("c", "2"), company("d")],
    )
    scores_df = make_df(
        spark,
        "company_id string, score_date date, composite_score double",
        [("a", DAY, 0.5)],
    )
    publish(
        store,
        lake.ops,
        updates_df,
        intent_scores=conform_to_schema(scores_df, serving.INTENT_SCORES, at("07-01")),
    )

    stored_rows = query_store(
        store,
        "SELECT company_id, company_name, date(created_at), date(updated_at) FROM companies ORDER BY 1",
    )
    assert [row[0] for row in stored_rows] == ["a", "b", "d"]
    assert stored_rows[0] == ("a", "新", "2026-01-01", "2026-02-01")
    assert [
        (row_id, reason[:15])
        for row_id, reason in read_reject_reasons(spark, lake, serving.COMPANIES)
    ] == [("c", "refused: UNIQUE")]
    assert query_store(
        store, "SELECT company_id, score_date, composite_score FROM intent_scores"
    ) == [("a", "2026-06-30", 0.5)]


def test_sqlite_store_rejects_remote_path():
    with pytest.raises(ValueError, match="name a database"):
        serving.ServingStore.sqlite("hdfs:///lake/serving.db")


def test_conform_to_schema_fills_ids_timestamps_and_defaults(spark):
    raw_df = make_df(
        spark,
        "company_id string, activity_date string, surplus int",
        [("a", "soon", 1), ("b", None, 2)],
    )
    first, second = (
        conform_to_schema(
            raw_df, serving.ACTIVITIES, at("07-01"), id_from=["company_id"]
        )
        .toArrow()
        .to_pylist()
    )
    assert list(first) == make_df(spark, schemas.ACTIVITIES, []).columns
    assert (first["activity_date"], first["signal_strength"], first["created_at"]) == (
        None,
        0.0,
        at("07-01"),
    )
    assert len({first["activity_id"], second["activity_id"], None}) == 3
