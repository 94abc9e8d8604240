"""Tests for lake storage under reruns, overwrites and interrupted writes."""

import gzip
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from firmlake.sources.files import scratch_folder, shared_folder
from firmlake.sources.lake import Dataset, KeyedTable
from tests.support import make_arrow_table, at, make_df, values

DATED_SCHEMA = "id int, dt date"
MONDAY, TUESDAY, WEDNESDAY = (date(2026, 6, day) for day in (1, 2, 3))
KEYED_SCHEMA = "key string, value int"


def test_table_reads_as_empty_before_first_write(spark, lake):
    for table in (
        Dataset(lake.gold, DATED_SCHEMA),
        KeyedTable(lake.gold, DATED_SCHEMA, ("id",)),
    ):
        assert table.read(spark).dtypes == [("id", "int"), ("dt", "date")]
        assert table.read(spark).isEmpty()


def test_json_lines_are_gzipped_lossless_and_readable_as_text(spark, lake):
    schema = "name string, empty string, missing string, seen timestamp, hour string"
    dataset = Dataset(lake.bronze, schema, ("hour",), format="json")
    df = make_df(
        spark, schema, [("青空𠮷\n", "", None, at("06-30T06:00:00.000001"), "06")]
    )
    dataset.append(df)
    (file,) = Path(lake.bronze, "hour=06").glob("*.json.gz")
    expected_line = '{"name":"青空𠮷\\n","empty":"","missing":null,"seen":"2026-06-30T06:00:00.000001Z"}\n'
    assert gzip.decompress(file.read_bytes()).decode() == expected_line
    assert values(dataset.read(spark)) == values(df)


def test_append_new_skips_existing_keys_and_prunes_date_partitions(spark, lake):
    dataset = Dataset(lake.silver, DATED_SCHEMA, ("dt",))
    dataset.append_new(
        make_df(spark, DATED_SCHEMA, [(1, MONDAY), (2, TUESDAY)]), ["id"]
    )
    # Add a corrupt file to verify that Monday's partition is never read.
    Path(lake.silver, f"dt={MONDAY}", "broken.parquet").write_text("not parquet")
    dataset.append_new(
        make_df(spark, DATED_SCHEMA, [(2, TUESDAY), (3, TUESDAY), (4, WEDNESDAY)]),
        ["id"],
    )
    assert values(dataset.read(spark, [TUESDAY, WEDNESDAY]), "id") == [2, 3, 4]


def test_append_ignores_temporary_files_from_failed_job(spark, lake):
    stale_task_dir = Path(
        lake.silver, "_temporary", "0", "task_202606010000_0001_m_000000"
    )
    stale_task_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table(DATED_SCHEMA, [(1, MONDAY)]),
        stale_task_dir / "part-00000.parquet",
    )
    dataset = Dataset(lake.silver, DATED_SCHEMA)
    dataset.append_new(make_df(spark, DATED_SCHEMA, [(1, MONDAY)]), ["id"])
    assert values(dataset.read(spark), "id") == [1]


def test_replace_days_clears_target_partitions_without_rows_and_preserves_others(
    spark, lake
):
    dataset = Dataset(lake.silver, DATED_SCHEMA, ("dt",))
    dataset.overwrite(
        make_df(spark, DATED_SCHEMA, [(1, MONDAY), (2, TUESDAY), (3, WEDNESDAY)])
    )
    dataset.replace_days(
        make_df(spark, DATED_SCHEMA, [(4, TUESDAY)]), [TUESDAY, WEDNESDAY]
    )
    assert values(dataset.read(spark)) == [(1, MONDAY), (4, TUESDAY)]


def test_upserts_apply_in_order_and_compact(spark, lake):
    table = KeyedTable(lake.gold, KEYED_SCHEMA, ("key",), compact_after=3)
    expected = {}
    for changes in (
        {"a": 1, "b": 1, None: 1},
        {"a": 2, None: 2},
        {"a": 3, "c": 3},
        {"b": None},
        {"c": 5},
    ):
        table.upsert(make_df(spark, KEYED_SCHEMA, changes.items()))
        expected |= changes
        assert sorted(values(table.read(spark)), key=str) == sorted(
            expected.items(), key=str
        )
        assert len(table.live_folders(spark)) <= 3


def test_small_upserts_do_not_rewrite_large_snapshot(spark, lake):
    table = KeyedTable(lake.gold, KEYED_SCHEMA, ("key",), compact_after=2)
    expected = {str(n): 0 for n in range(40)}
    table.replace(make_df(spark, KEYED_SCHEMA, expected.items()))
    (snapshot,) = table.live_folders(spark)
    for changes in ({"1": 1}, {"1": 2, "new": 2}, {}, {"2": 4}):
        table.upsert(make_df(spark, KEYED_SCHEMA, changes.items()))
        expected |= changes
    assert table.live_folders(spark)[:-1] == [snapshot]
    assert values(table.read(spark)) == sorted(expected.items())


def test_failed_write_preserves_previous_table_version(spark, lake):
    table = KeyedTable(lake.gold, KEYED_SCHEMA, ("key",))
    table.replace(make_df(spark, KEYED_SCHEMA, [("a", 1)]))
    with pytest.raises(Exception, match="stopped"):
        table.replace(table.read(spark).withColumn("value", raise_error("stopped")))
    assert values(table.read(spark)) == [("a", 1)]
    table.upsert(make_df(spark, KEYED_SCHEMA, [("b", 2)]))
    assert values(table.read(spark)) == [("a", 1), ("b", 2)]


def make_fake_session(master, **settings):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_scratch_folder_is_under_configured_checkpoint_dir():
    cluster_session = make_fake_session(
        "yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch_folder(cluster_session).startswith("hdfs:///shared/firmlake-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session(master))
