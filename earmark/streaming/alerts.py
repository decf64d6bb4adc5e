"""Streaming job that raises alerts for runs whose playlists are not populated in time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from earmark.operators import delivery
from earmark.sources.inputs import Source, read_stream
from earmark.sources.tables import BatchId, TableStore, upsert_by_keys
from earmark.streaming.runner import EventLog, process_available_batches


def stream_publish_timeouts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
    timeout_seconds: int = 3600,
    now: datetime | None = None,
) -> DataFrame:
    """Write runs whose playlist was not populated by the deadline to ``publish_alerts``.

    Runs and receipts may arrive in any order, and a late-arriving receipt clears its run's alert. Only
    deadlines up to ``now`` (UTC) raise alerts; if ``now`` is omitted, all deadlines are treated as expired.
    """
    runs = read_stream(
        spark, source, "run_requests", files_per_batch
    ).withColumnRenamed("requested_at", "moment")
    receipts = read_stream(
        spark, source, "publish_receipts", files_per_batch
    ).withColumnRenamed("sent_at", "moment")
    events = runs.unionByName(
        receipts.drop("playlist_id", "body"), allowMissingColumns=True
    )
    store = TableStore(spark, output)
    event_log = EventLog(store, "run_log", "run_id", "moment", timeout_seconds)
    schema = "run_id bigint, user_id string, deadline timestamp_ntz, attempts bigint, last_status int, filled boolean"
    progress_table = store.table(
        "run_progress", merge=upsert_by_keys("run_id"), schema=schema
    )

    def update_run_progress(batch: DataFrame, batch_id: BatchId) -> None:
        event_log.append(batch)
        related_events = event_log.surroundings(batch)
        affected_runs = delivery.served_runs(
            related_events.filter("affected").selectExpr(
                "run_id", "user_id", "moment AS requested_at"
            )
        )
        related_receipts = (
            related_events.filter("receipt_id IS NOT NULL")
            .drop("user_id")
            .withColumnRenamed("moment", "sent_at")
        )
        progress_table.add_batch(
            delivery.progress_by_deadline(
                affected_runs, related_receipts, timeout_seconds
            ),
            batch_id,
        )

    process_available_batches(events, store, "run_progress", update_run_progress)
    overdue_runs = progress_table.read().filter("NOT filled").drop("filled")
    if now is not None:
        overdue_runs = overdue_runs.filter(
            f"deadline <= TIMESTAMP_NTZ '{now.isoformat()}'"
        )
    return store.save("publish_alerts", overdue_runs)
