"""File streaming source for a landing directory, and the query setup shared by all streaming jobs."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from firmlake.sources.files import exists, scratch_folder, scratch_scope, touch

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Spark skips files this much older than the newest it has seen. Set high so that restored backfills are read.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Feed:
    """A streaming source backed by a landing directory of Parquet files.

    With a trigger ``interval`` such as ``"15 minutes"`` a job keeps running; without one it processes the
    available files and stops. Either way it resumes from its checkpoint. ``state_partitions`` is fixed on a job's
    first run, and defaults to the session's shuffle partition count.
    """

    path: str
    files_per_batch: int | None = None
    interval: str | None = None
    state_partitions: int | None = None

    @classmethod
    def replaying(
        cls,
        spark: SparkSession,
        path: str,
        schema: str,
        staging_path: str,
        num_batches: int = 3,
        stage_as: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> "Feed":
        """Create a feed that replays a stored table in about ``num_batches`` batches to backfill a job's state.

        The table is streamed in place unless it has too few files. In that case it is split into ``staging_path``
        only once, so that a restarted job finds the files listed in its checkpoint. ``stage_as`` can mask values
        that must not be written to the staging copy.
        """
        df = spark.read.schema(schema).parquet(path)
        num_files = len(df.inputFiles())
        if num_files < max(num_batches, 2):
            path = staging_path
            if not exists(spark, f"{path}/_staged"):
                rows_per_file = math.ceil(df.count() / num_batches)
                stage_as(df).write.option("maxRecordsPerFile", rows_per_file).parquet(
                    path, mode="append"
                )
                touch(spark, f"{path}/_staged")
            num_files = len(spark.read.schema(schema).parquet(path).inputFiles())
        # Every state partition writes a file per batch, so cap the partition count for small tables.
        max_partitions = max(
            df.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
        )
        return cls(
            path,
            math.ceil(num_files / num_batches),
            state_partitions=min(
                max_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
            ),
        )

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the feed as a streaming DataFrame."""
        reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
        if self.files_per_batch:
            reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.path)

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame], object],
        checkpoint_path: str,
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` on each micro-batch of new or updated rows.

        The last batch may be replayed after a restart, so ``process_batch`` must be idempotent. A batch's scratch
        tables are cleaned up once it has been processed.
        """
        spark = stream_df.sparkSession

        def stage_and_process(batch_df: DataFrame, _batch_id: int) -> None:
            # Staging commits the batch's state only once and gives it a known size. It also moves the batch out of
            # the stream's own session, where stateful queries disable adaptive query execution.
            with scratch_scope(spark):
                staging_path = scratch_folder(spark)
                batch_df.write.parquet(staging_path)
                process_batch(spark.read.schema(batch_df.schema).parquet(staging_path))

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(stage_and_process)
            .trigger(**trigger)
        )
        original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
        # A query copies the session config at startup, so the override can be reverted afterwards.
        spark.conf.set(
            _SHUFFLE_PARTITIONS_KEY, self.state_partitions or original_partitions
        )
        try:
            return writer.start(checkpointLocation=checkpoint_path)
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)
