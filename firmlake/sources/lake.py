"""Data lake zones and the two table types stored in them.

``Dataset`` is a plain partitioned directory that any engine can read. ``KeyedTable`` supports upserts
by key. Both have an explicit schema, read as empty before the first write and assume a single writer
at a time.
"""

import secrets
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import DateType, StructType

from firmlake.frames import (
    collect_distinct_dates,
    empty_dataframe,
    exclude_existing_keys,
)
from firmlake.functions.json_values import LOSSLESS_JSON_OPTIONS
from firmlake.sources.files import (
    exists,
    list_names,
    read_marker,
    scratch_folder,
    write_marker,
)

_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {**LOSSLESS_JSON_OPTIONS, "compression": "gzip", "mode": "FAILFAST"},
}
# Compaction rewrites a keyed table's snapshot once changed rows reach this fraction of its row count.
_COMPACTION_RATIO = 0.25


class Lake:
    """Zone paths under a lake root: raw, cleaned and modelled data, model outputs, and operational metadata."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.bronze = f"{self.root}/bronze"
        self.silver = f"{self.root}/silver"
        self.gold = f"{self.root}/gold"
        self.features = f"{self.root}/ai-features"
        self.ops = f"{self.root}/ops"
        self.checkpoints = f"{self.ops}/checkpoints"


def open_lake(spark: SparkSession, root: str | None) -> Lake:
    """Return the lake at ``root``, defaulting to a new, empty lake in the session's shared directory."""
    return Lake(root or scratch_folder(spark))


@dataclass(frozen=True)
class Dataset:
    """A Parquet or gzipped JSON Lines dataset with Hive-style partitioning.

    The declared schema also applies to partition columns, which preserves the leading zero in ``hour=06``.
    ``sort_by`` sorts rows within each file so that filters on those columns can skip row groups.
    ``gather`` rebalances by the partition columns before writing, to avoid one small file per task and partition;
    disable it when a write touches only a few partitions. ``days`` arguments are values of the first partition
    column, which need not be a date.
    """

    path: str
    schema: str
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    format: str = "parquet"
    gather: bool = True

    def read(
        self, spark: SparkSession, days: Iterable[date] | None = None
    ) -> DataFrame:
        """Read the dataset, optionally pruning to the partitions in ``days`` before listing data files."""
        if days is None:
            paths = [self.path] if exists(spark, self.path) else []
        else:
            paths = list(self._stored_days(spark, days).values())
        if not paths:
            return empty_dataframe(spark, self.schema)
        schema = _parse_schema(self.schema)
        df = spark.read.load(
            paths,
            self.format,
            schema,
            basePath=self.path,
            **_FORMAT_OPTIONS[self.format],
        )
        return df.select(*schema.names)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire dataset."""
        self._writer(df).save(
            self.path, mode="overwrite", partitionOverwriteMode="static"
        )

    def replace_days(self, df: DataFrame, days: Sequence[date]) -> None:
        """Overwrite the partitions in ``days``, truncating any with no rows in ``df``. Others are left unchanged."""
        spark = df.sparkSession
        partition_col = self.partition_by[0]
        existing_paths = self._stored_days(spark, days)
        days_to_truncate = (
            existing_paths.keys() - map(str, collect_distinct_dates(df, partition_col))
            if existing_paths
            else ()
        )
        self._writer(df, one_day=len(days) == 1).save(
            self.path, mode="overwrite", partitionOverwriteMode="dynamic"
        )
        for day in days_to_truncate:
            empty_df = empty_dataframe(spark, self.schema).drop(partition_col)
            empty_df.write.save(
                existing_paths[day],
                self.format,
                "overwrite",
                list(self.partition_by[1:]) or None,
            )

    def remove(self, deletes_df: DataFrame, key_cols: Sequence[str]) -> None:
        """Delete rows whose keys appear in ``deletes_df``, which must also include the first partition column.

        Only affected partitions are rewritten. Retained rows are staged first, so an interrupted job loses no
        data. Call ``recover`` before reading the dataset for the next delete.
        """
        spark = deletes_df.sparkSession
        days = collect_distinct_dates(deletes_df, self.partition_by[0])
        if days:
            self._survivors.overwrite(
                self.read(spark, days).join(deletes_df, list(key_cols), "left_anti")
            )
            write_marker(spark, self._pending, ",".join(map(str, days)))
            self.recover(spark)

    def recover(self, spark: SparkSession) -> None:
        """Complete any pending delete by rewriting the affected partitions from the staged rows."""
        pending_days = read_marker(spark, self._pending)
        if pending_days:
            self.replace_days(self._survivors.read(spark), pending_days.split(","))
            write_marker(spark, self._pending, "")
            self._survivors.overwrite(empty_dataframe(spark, self.schema))

    def append_new(
        self, df: DataFrame, key_cols: Sequence[str], among: Column | None = None
    ) -> None:
        """Append rows whose keys are not already in the dataset. Keys must be unique within ``df``.

        Duplicates are assumed to have the same date as the original row, so a date-partitioned dataset is scanned
        only for the incoming dates. ``among`` is an additional filter on the existing rows to check.
        """
        spark = df.sparkSession
        if exists(spark, self.path):
            is_date_partitioned = (
                self.partition_by
                and df.schema[self.partition_by[0]].dataType == DateType()
            )
            existing_df = self.read(
                spark,
                (
                    collect_distinct_dates(df, self.partition_by[0])
                    if is_date_partitioned
                    else None
                ),
            )
            df = exclude_existing_keys(
                df,
                existing_df if among is None else existing_df.filter(among),
                key_cols,
            )
        self.append(df)

    def append(self, df: DataFrame) -> None:
        """Append rows without deduplication. The caller must ensure that they are new."""
        # With the default attempt ID, Hadoop would also commit task output left behind by a killed job.
        attempt_id = secrets.randbits(31)
        self._writer(df).option(
            "mapreduce.job.application.attempt.id", attempt_id
        ).save(self.path, mode="append")

    @property
    def _survivors(self) -> "Dataset":
        return replace(
            self, path=f"{self.path}/_survivors/rows", partition_by=(), sort_by=()
        )

    @property
    def _pending(self) -> str:
        return f"{self.path}/_survivors/partitions"

    def _stored_days(self, spark: SparkSession, days: Iterable[date]) -> dict[str, str]:
        existing_names = set(list_names(spark, self.path))
        partition_folders = {str(day): f"{self.partition_by[0]}={day}" for day in days}
        return {
            day: f"{self.path}/{folder}"
            for day, folder in partition_folders.items()
            if folder in existing_names
        }

    def _writer(self, df: DataFrame, one_day: bool = False) -> DataFrameWriter:
        df = _conform_to_schema(df, self.schema)
        if self.partition_by and self.gather and not one_day:
            # Unlike repartition, the rebalance hint splits skewed partitions across multiple tasks.
            df = df.hint("rebalance", *self.partition_by)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = df.write.format(self.format).options(**_FORMAT_OPTIONS[self.format])
        return writer.partitionBy(*self.partition_by) if self.partition_by else writer


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read Parquet table, stored as a full snapshot followed by versioned delta directories.

    An upsert writes only the incoming rows. A directory is committed once Spark writes its ``_SUCCESS`` marker and
    is then immutable, so a failed write leaves the previous version readable. After ``compact_after`` upserts, the
    deltas are compacted into one. The snapshot is rewritten only when changes reach ``_COMPACTION_RATIO`` of its
    row count, so compaction cost scales with the volume of changes. Key comparisons are null-safe.
    """

    path: str
    schema: str
    key: tuple[str, ...]
    compact_after: int = 16

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the table has at least one committed write."""
        return bool(self.live_folders(spark))

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest row for each key."""
        return self._combined(spark, self.live_folders(spark))

    def replace(self, df: DataFrame) -> None:
        """Replace the table with a new snapshot of ``df``, which may be derived from the table itself."""
        self._commit(df, "snapshot")

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. Keys must be unique within ``df``."""
        spark = df.sparkSession
        existing_folders = self.live_folders(spark)
        self._commit(df, "changes" if existing_folders else "snapshot")
        if len(existing_folders) >= self.compact_after:
            snapshot_folder, *delta_folders = self.live_folders(spark)
            changes_df = self._combined(spark, delta_folders)
            if (
                changes_df.count()
                < _COMPACTION_RATIO * self._combined(spark, [snapshot_folder]).count()
            ):
                self._commit(changes_df, "merged")
            else:
                self.replace(self.read(spark))

    def live_folders(self, spark: SparkSession) -> list[str]:
        """Return the directories in the current table version, oldest first. All others can be expired."""
        active_folders: list[str] = []
        for name in reversed(list_names(spark, self.path)):
            is_superseded = (
                active_folders
                and active_folders[0].endswith("merged")
                and not name.endswith("snapshot")
            )
            if not is_superseded and exists(spark, f"{self.path}/{name}/_SUCCESS"):
                active_folders.insert(0, name)
                if name.endswith("snapshot"):
                    break
        return active_folders

    def _combined(self, spark: SparkSession, folders: Sequence[str]) -> DataFrame:
        dfs = [
            spark.read.schema(self.schema).parquet(f"{self.path}/{name}")
            for name in folders
        ]
        if len(dfs) < 2:
            return dfs[0] if dfs else empty_dataframe(spark, self.schema)
        key_struct = struct(*self.key).alias("key")
        row_struct = struct("*").alias("row")
        snapshot_df, *delta_dfs = (
            df.select(key_struct, row_struct, lit(i).alias("version"))
            for i, df in enumerate(dfs)
        )
        changes_df = reduce(DataFrame.union, delta_dfs)
        unchanged_df = snapshot_df.join(changes_df.select("key"), "key", "left_anti")
        if len(delta_dfs) > 1:
            changes_df = changes_df.groupBy("key").agg(
                max_by("row", "version").alias("row")
            )
        return unchanged_df.select("row.*").union(changes_df.select("row.*"))

    def _commit(self, df: DataFrame, commit_type: str) -> None:
        prefixes = [
            name.partition("-")[0] for name in list_names(df.sparkSession, self.path)
        ]
        version = (
            max((int(prefix) for prefix in prefixes if prefix.isdigit()), default=0) + 1
        )
        writer = _conform_to_schema(df, self.schema).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.parquet(f"{self.path}/{version:010d}-{commit_type}")


def _conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the columns declared in ``schema``, in order. A missing column raises an error."""
    cast_exprs = (
        f"cast(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in _parse_schema(schema)
    )
    return df.selectExpr(*cast_exprs)


@cache
def _parse_schema(schema: str) -> StructType:
    return StructType.fromDDL(schema)
