"""Run a streaming query over the available files and write its micro-batches exactly once."""

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame

from earmark.operators.skew import prepare_skew_join_lookup
from earmark.sources import files
from earmark.sources.scratch import checkpoint
from earmark.sources.tables import BatchId, TableStore


def process_available_batches(
    stream: DataFrame,
    store: TableStore,
    name: str,
    handler: Callable[[DataFrame, BatchId], None],
    output_mode: str = "append",
) -> None:
    """Pass all unprocessed input to ``handler`` in micro-batches, then stop.

    The streaming checkpoint is stored alongside the tables. After an interruption Spark replays the last
    micro-batch with the same id, which ``StoredTable.add_batch`` skips if it is already committed.
    """
    stream_id = Future()

    def process_batch(batch: DataFrame, batch_number: int) -> None:
        # Materialize the batch: state is saved only for fully consumed partitions, and ``handler`` may read less.
        batch.persist().count()
        try:
            handler(batch, BatchId(stream_id.result(), batch_number))
        finally:
            batch.unpersist()

    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{store.folder}/_progress/{name}")
        .trigger(availableNow=True)
        .start()
    )
    try:
        stream_id.set_result(str(query.id))
        query.awaitTermination()
    finally:
        query.stop()


class EventLog:
    """A day-partitioned log for joining each event to those with the same ``key`` up to ``seconds`` later.

    A micro-batch replayed after a restart is appended again, like any other redelivered rows.
    """

    def __init__(
        self, store: TableStore, name: str, key: str, time_column: str, seconds: int
    ):
        self._spark = store.spark
        self._path = f"{store.folder}/{name}"
        self._key = key
        self._time = time_column
        self._seconds = max(int(seconds), 1)

    def append(self, batch: DataFrame) -> None:
        with_day = batch.selectExpr("*", f"date({self._time}) AS day")
        with_day.write.mode("append").partitionBy("day").parquet(self._path)

    def folders_near(self, batch: DataFrame) -> list[str]:
        """Return the day partitions that may hold related events. Files in other partitions are not listed or opened."""
        margin = f"INTERVAL {2 * self._seconds} SECONDS"
        days = batch.selectExpr(
            f"explode(sequence(date({self._time} - {margin}), date({self._time} + {margin}))) day"
        )
        candidate_partitions = {
            name
            for (name,) in days.distinct().selectExpr("concat('day=', day)").collect()
        }
        partition_paths = files.glob_paths(
            self._spark, f"{files.escape(self._path)}/day=*"
        )
        return sorted(
            path
            for path in partition_paths
            if path.rpartition("/")[2] in candidate_partitions
        )

    def surroundings(self, batch: DataFrame) -> DataFrame:
        """Return logged events that share a batch event's key and fall in the same or an adjacent time bucket.

        Buckets are ``seconds`` wide. ``affected`` flags events that a batch event may follow within that
        interval; all other events that follow them within the interval are also included.
        """
        partition_paths = self.folders_near(batch)
        if not partition_paths:
            return batch.selectExpr("*", "false AS affected")
        bucket_expr = f"floor(CAST({self._time} - TIMESTAMP_NTZ '1970-01-01' AS decimal(24, 6)) / {self._seconds})"
        bucket_offsets = batch.selectExpr(
            self._key, f"{bucket_expr} AS period", "explode(array(-1, 0, 1)) AS step"
        )
        buckets = (
            bucket_offsets.selectExpr(self._key, "period + step AS period", "step")
            .groupBy(self._key, "period")
            .min("step")
        )
        events = self._spark.read.schema(batch.schema).parquet(
            *map(files.escape, partition_paths)
        )
        related_events = events.selectExpr("*", f"{bucket_expr} AS period").join(
            prepare_skew_join_lookup(buckets), [self._key, "period"]
        )
        return checkpoint(
            related_events.selectExpr(*batch.columns, "`min(step)` <= 0 AS affected")
        )
