"""Tests for the company pipeline, from raw feed ingestion to the gold tables."""

import json
import re
from collections import defaultdict
from datetime import date
from pathlib import Path

import pytest

from firmlake.jobs import companies, landing
from firmlake.jobs.daily import DailyRun, crawled_companies
from firmlake.operators.resolution import resolve_entities
from firmlake.plans.companies import silver_cleansing
from firmlake.plans.ingestion import daily_run
from firmlake.plans.ingestion_sql import INGEST_GOVERNMENT_MASTER
from firmlake.sources import tables as schemas
from tests.brute_force import ParsedPage, normalized_name, read_rows
from tests.support import DAY, at, make_df, get_physical_plan, run_sql, values

ONE, TWO, THREE = (f"{n:013}" for n in (1, 2, 3))
DAYS = [date(2026, 6, day) for day in (1, 2, 3)]


def make_crawl_page(fetch_id, fetched_at, name, corporate_number=None):
    attribute = (
        ""
        if corporate_number is None
        else f' data-corporate-number="{corporate_number}"'
    )
    body = f'<div{attribute}><h1 class="company-name">{name}</h1><p class="address">東京都港区</p>'
    return (
        fetch_id,
        f"https://{fetch_id}.example/",
        at(fetched_at),
        "utf-8",
        body.encode(),
    )


def record(record_id, corporate_number, name, prefecture, updated_at, **extra_fields):
    identity_fields = {
        "record_id": record_id,
        "corporate_number": corporate_number,
        "company_name": name,
    }
    return {
        **identity_fields,
        "prefecture_code": prefecture,
        "updated_at": updated_at and at(updated_at),
        **extra_fields,
    }


@pytest.fixture
def code_lists(spark):
    return make_df(
        spark,
        schemas.CODE_LISTS,
        [("13", "prefecture", "東京都", None), ("99", "prefecture", "東京", None)],
    )


def reference_cleansed_companies(observations, code_lists):
    prefectures = sorted(
        (code["code"], code["code_name"])
        for code in code_lists
        if code["kind"] == "prefecture"
    )
    rows_by_entity = defaultdict(list)
    for raw in observations:
        corporate_number = re.sub(r"\D", "", raw["corporate_number"] or "") or None
        name = normalized_name(raw["company_name"])
        prefecture_code = next(
            (
                code
                for code, prefix in prefectures
                if (raw["address"] or "").strip().startswith(prefix)
            ),
            None,
        )
        is_valid = (
            name
            and (not raw["corporate_number"] or len(corporate_number or "") == 13)
            and re.fullmatch(r"(\d{3}-?\d{4}\n?)?", raw.get("postal_code") or "")
            and (raw["employee_count"] or 0) >= 0
        )
        row = (
            raw["origin"],
            raw["origin_id"],
            name,
            corporate_number,
            prefecture_code,
            raw["employee_count"],
            raw["updated_at"],
        )
        rows_by_entity[corporate_number or (name, prefecture_code)].append(
            (row, is_valid)
        )
    for entity_key, entity_rows in rows_by_entity.items():
        latest_row = max(
            (row for row, _ in entity_rows),
            key=lambda row: (row[6] is not None, row[6], row[0], row[1]),
        )
        for row, is_valid in entity_rows:
            yield entity_key, (
                *row,
                (
                    "quarantined"
                    if not is_valid
                    else "published" if row is latest_row else "superseded"
                ),
            )


def read_crawl_observations(tables_dir):
    return [
        {
            "origin": "crawl",
            "origin_id": page["fetch_id"],
            "updated_at": page["fetched_at"],
            **ParsedPage(page).profile(),
        }
        for page in read_rows(tables_dir, "crawl_pages", key="fetch_id")
    ]


def test_cleansing_matches_reference(spark, tables, lake):
    registry_query = f"SELECT 'registry' AS origin, line_id AS origin_id, * FROM ({INGEST_GOVERNMENT_MASTER})"
    observations = (
        read_crawl_observations(tables)
        + run_sql(tables, f"{registry_query} WHERE status = 'parsed'").to_pylist()
    )
    expected = sorted(
        row
        for _, row in reference_cleansed_companies(
            observations, read_rows(tables, "code_lists")
        )
    )
    actual = silver_cleansing(spark, tables, lake.root).toArrow().to_pylist()
    assert sorted(tuple(row.values()) for row in actual) == expected
    for status, get_table in {
        "published": companies.clean_companies,
        "quarantined": companies.held_sightings,
    }.items():
        expected_ids = [row[:2] for row in expected if row[-1] == status]
        assert (
            values(get_table(lake.silver).read(spark), "origin", "origin_id")
            == expected_ids
        )


def test_daily_runs_match_sequential_reference(spark, tables):
    observations = read_crawl_observations(tables)
    gold_keys = set()
    expected = []
    for day in sorted(
        {observation["updated_at"].date() for observation in observations}
    ):
        daily_observations = [
            observation
            for observation in observations
            if observation["updated_at"].date() == day
        ]
        rows = list(
            reference_cleansed_companies(
                daily_observations, read_rows(tables, "code_lists")
            )
        )
        valid_count = sum(row[-1] != "quarantined" for _, row in rows)
        passes_quality_gate = valid_count / len(rows) >= 0.995
        upserted_keys = {
            entity_key
            for entity_key, row in rows
            if passes_quality_gate and row[-1] == "published"
        }
        counts = (
            len(upserted_keys - gold_keys),
            len(upserted_keys & gold_keys),
            len(upserted_keys | gold_keys),
        )
        expected.append(
            (
                day,
                len(rows),
                valid_count,
                valid_count / len(rows),
                passes_quality_gate,
                *counts,
            )
        )
        gold_keys |= upserted_keys
    assert values(daily_run(spark, tables)) == expected


@pytest.mark.parametrize("stage", ["land", "cleanse_and_gate", "merge", "audit"])
def test_daily_run_resumes_after_interruption_at_any_stage(
    spark, lake, code_lists, monkeypatch, stage
):
    passing_day_pages = [
        make_crawl_page(1, "06-01", "A", ONE),
        make_crawl_page(1, "06-01", "A", ONE),
        make_crawl_page(2, "06-01", "B"),
    ]
    failing_day_pages = [
        make_crawl_page(3, "06-02", "C", THREE),
        make_crawl_page(4, "06-02", ""),
    ]
    last_day_pages = [
        make_crawl_page(5, "06-03", "A2", ONE),
        make_crawl_page(6, "06-03T23:59", "D", TWO),
    ]
    job = DailyRun(
        make_df(
            spark,
            schemas.CRAWL_PAGES,
            passing_day_pages + failing_day_pages + last_day_pages,
        ),
        code_lists,
        lake,
    )

    def fail_before_checkpoint(days, run_stage=getattr(job, stage)):
        run_stage(days)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(job, stage, fail_before_checkpoint)
        job.run(DAYS[:2])
    audit_rows = values(
        job.run(DAYS), "dt", "items", "published", "inserted", "updated", "gold_rows"
    )
    assert audit_rows == [
        (DAYS[0], 2, True, 2, 0, 2),
        (DAYS[1], 2, False, 0, 0, 2),
        (DAYS[2], 2, True, 1, 1, 3),
    ]
    assert values(crawled_companies(lake.gold).read(spark), "company_name") == [
        "A2",
        "B",
        "D",
    ]
    assert values(landing.crawl_items(lake.bronze).read(spark), "fetch_id") == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]

    monkeypatch.setattr(job, stage, fail_before_checkpoint)
    assert job.run(DAYS).count() == 3


def test_daily_run_preserves_cleansing_job_output(spark, tables, lake):
    published_ids = values(
        silver_cleansing(spark, tables, lake.root).filter("status = 'published'"),
        "origin",
        "origin_id",
    )
    expected_count = sum(
        observation["updated_at"].date() == DAY
        for observation in read_crawl_observations(tables)
    )
    assert values(daily_run(spark, tables, lake.root, [DAY]), "items") == [
        expected_count
    ]
    assert (
        values(
            companies.clean_companies(lake.silver).read(spark), "origin", "origin_id"
        )
        == published_ids
    )


def test_late_arriving_pages_update_or_retract_their_day_and_recompute_later_days(
    spark, lake, code_lists
):
    def run_daily_job(pages):
        audit_df = DailyRun(
            make_df(spark, schemas.CRAWL_PAGES, pages), code_lists, lake
        ).run(DAYS[:2])
        return [
            row[1:]
            for row in values(
                audit_df, "dt", "items", "inserted", "updated", "gold_rows"
            )
        ]

    pages = [
        make_crawl_page(1, "06-01", "A", ONE),
        make_crawl_page(2, "06-02", "B", TWO),
    ]
    assert run_daily_job(pages) == [(1, 1, 0, 1), (1, 1, 0, 2)]
    pages.append(make_crawl_page(3, "06-01T18:00", "early B", TWO))
    assert run_daily_job(pages) == [(2, 2, 0, 2), (1, 0, 1, 2)]
    assert values(crawled_companies(lake.gold).read(spark), "company_name") == [
        "A",
        "B",
    ]
    pages.append(make_crawl_page(4, "06-01T19:00", ""))
    assert run_daily_job(pages) == [(3, 0, 0, 0), (1, 1, 0, 1)]
    assert values(crawled_companies(lake.gold).read(spark), "company_name") == ["B"]


def test_day_without_pages_is_audited_but_not_published(spark, lake, code_lists):
    job = DailyRun(
        make_df(spark, schemas.CRAWL_PAGES, [make_crawl_page(1, "06-01", "A")]),
        code_lists,
        lake,
    )
    assert values(job.run(DAYS[:2]))[1] == (DAYS[1], 0, 0, 0.0, False, 0, 0, 1)


def test_corporate_numbers_without_digits_are_not_used_as_deduplication_keys(
    spark, lake, code_lists
):
    pages = [
        make_crawl_page(1, "06-01", "A", "INVALID"),
        make_crawl_page(2, "06-01", "B", ""),
        make_crawl_page(3, "06-01", "C", ""),
    ]
    landing.land_crawl(
        make_df(
            spark,
            schemas.CRAWL_PAGES,
            [*pages, make_crawl_page(4, "06-01", "crawled", ONE)],
        ),
        lake.bronze,
    )
    registry_record = {
        "company_name": "registered",
        "corporate_number": ONE,
        "postal_code": "150-0031\n",
    }
    line = json.dumps({**registry_record, "updated_at": "2026-06-01T00:00:00Z"})
    landing.land_registry(
        make_df(spark, schemas.REGISTRY_LINES, [(0, at("06-02"), line)]), lake.bronze
    )
    for _ in range(2):
        companies.cleanse_companies(code_lists, lake.bronze, lake.silver, DAY)
        clean_rows = values(
            companies.clean_companies(lake.silver).read(spark),
            "company_name",
            "prefecture_code",
            "dt",
        )
        assert clean_rows == [
            ("B", "13", DAY),
            ("C", "13", DAY),
            ("registered", None, DAY),
        ]
        quarantined_rows = values(
            companies.held_sightings(lake.silver).read(spark),
            "raw.corporate_number",
            "errors",
        )
        assert quarantined_rows == [("INVALID", ["invalid corporate_number: INVALID"])]


def test_reingesting_registry_day_overwrites_its_bronze_and_quarantine_partitions(
    spark, lake
):
    def ingest(*lines):
        landing.ingest_registry(
            make_df(spark, schemas.REGISTRY_LINES, lines), lake.bronze, lake.silver
        )

    ingest((1, at("06-01"), "cut {"), (2, at("06-02"), "[]"))
    ingest((3, at("06-02"), "{}"))
    assert values(landing.read_registry(spark, lake.bronze), "line_id", "status") == [
        (1, "malformed"),
        (3, "parsed"),
    ]
    assert values(landing.malformed_lines(lake.silver).read(spark), "raw_line") == [
        "cut {"
    ]


def test_entity_resolution_keeps_latest_record_per_number_or_name_in_one_shuffle(spark):
    records = [
        record(1, ONE, "青空", "13", "01-01"),
        record(2, ONE, "青空", "13", "01-02"),
        record(3, ONE, "青空", "13", None),
        record(4, None, "株式会社青空", "13", "01-01"),
        record(5, None, "(株)青空", "13", "01-03"),
        record(6, None, "青空株式会社", "13", "01-01"),
        record(7, None, "青空", "01", "01-01"),
        record(8, None, "青空", "01", "01-01"),
    ]
    resolved_df = resolve_entities(make_df(spark, schemas.COMPANY_RECORDS, records))
    assert get_physical_plan(resolved_df).count("Exchange") == 1
    assert (
        values(resolved_df, "record_id")
        == values(resolve_entities(resolved_df), "record_id")
        == [2, 5, 6, 8]
    )


def test_rerunning_entity_resolution_fully_overwrites_gold_table(spark, lake):
    for run_index, prefectures in enumerate([["13", "27"], ["01", "", None]]):
        records = [
            record(n, None, "青空", code, "01-01") for n, code in enumerate(prefectures)
        ]
        make_df(spark, schemas.COMPANY_RECORDS, records).write.parquet(
            f"{lake.silver}/{run_index}"
        )
        companies.resolve_to_gold(spark, f"{lake.silver}/{run_index}", lake.gold)
    assert values(
        companies.resolved_companies(lake.gold).read(spark), "prefecture_code"
    ) == [None, None, "01"]
    assert Path(lake.gold, "prefecture_code=01").is_dir()


def test_dimension_upsert_is_idempotent(spark, lake):
    existing_company = {
        "company_id": "c1",
        "corporate_number": ONE,
        "company_name": "old",
        "address": "kept",
        "capital_amount": 5,
    }
    master_df = make_df(
        spark,
        schemas.COMPANIES,
        [{**existing_company, "created_at": at("01-01"), "updated_at": at("01-01")}],
    )
    changes = [
        record(1, ONE, "株式会社new", "13", "12-31"),
        record(2, TWO, "other", "27", "12-31"),
    ]
    dimension = companies.company_dimension(lake.gold)
    snapshots = []
    for run_time in (at("07-01"), at("07-02")):
        companies.merge_into_dimension(
            master_df,
            make_df(spark, schemas.COMPANY_RECORDS, changes),
            lake.gold,
            run_time,
        )
        snapshots.append(
            dimension.read(spark).toArrow().sort_by("corporate_number").to_pylist()
        )
    assert snapshots[0] == snapshots[1]
    updated, inserted = snapshots[0]
    assert (
        updated.items()
        >= {
            **existing_company,
            "company_name": "株式会社new",
            "company_name_normalized": "new",
        }.items()
    )
    assert (updated["created_at"], updated["updated_at"], inserted["created_at"]) == (
        at("01-01"),
        *[at("07-01")] * 2,
    )
