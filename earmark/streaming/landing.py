"""Streaming jobs that ingest the music service's API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from earmark.functions.dates import hour_start
from earmark.functions.json_text import is_json
from earmark.functions.sql import named_exprs
from earmark.operators import lookups, responses
from earmark.sources.inputs import Source, read_stream
from earmark.sources.tables import BatchId, TableStore, upsert_by_keys
from earmark.streaming.runner import EventLog, process_available_batches


def _explode_page_elements(pages: DataFrame) -> DataFrame:
    return (
        responses.get_valid_responses(pages, "page")
        .selectExpr("*", "posexplode(elements.track.id) AS (element_pos, id)")
        .selectExpr(
            "response_id",
            "element_pos",
            "request_key AS playlist_id",
            "page_offset",
            "id",
            "fetched_at",
        )
    )


def stream_page_ingest(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append the elements of valid pages to ``page_entries``, and rejected pages to ``page_quarantine``."""
    raw_responses = read_stream(spark, source, "responses", files_per_batch)
    pages = responses.parse_bodies(raw_responses, ["page"]).dropDuplicates(
        ["response_id"]
    )
    store = TableStore(spark, output)
    entries_table = store.table(
        "page_entries", schema=_explode_page_elements(pages).schema
    )
    quarantine_table = store.table("page_quarantine")

    def write_batch(batch: DataFrame, batch_id: BatchId) -> None:
        entries_table.add_batch(_explode_page_elements(batch), batch_id)
        quarantine_table.add_batch(responses.get_rejected_responses(batch), batch_id)

    process_available_batches(pages, store, "page_entries", write_batch)
    return entries_table.read()


def stream_track_upsert(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each track's latest popularity and audio features into ``latest_tracks``.

    Records are ordered by fetch time, so a late-arriving older response never overwrites newer data.
    """
    raw_responses = read_stream(spark, source, "responses", files_per_batch)
    latest_tracks = lookups.latest_tracks(
        responses.parse_bodies(raw_responses, responses.LOOKUP_KINDS)
    )
    store = TableStore(spark, output)
    tracks_table = store.table(
        "latest_tracks", merge=upsert_by_keys("id"), schema=latest_tracks.schema
    )
    process_available_batches(
        latest_tracks, store, "latest_tracks", tracks_table.add_batch, "update"
    )
    return tracks_table.read()


def stream_error_windows(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count responses, failures, rate-limited requests and invalid JSON per kind and hour in ``error_windows``."""
    hourly_counts = (
        read_stream(spark, source, "responses", files_per_batch)
        .select(
            "response_id",
            "kind",
            "status",
            hour_start("fetched_at").alias("window_start"),
            when(expr("status = 200"), ~is_json("body")).alias("is_invalid"),
        )
        .dropDuplicates(["response_id"])
        .groupBy("kind", "window_start")
        .agg(
            *named_exprs(
                response_count="count(*)",
                http_failures="count_if(status IS DISTINCT FROM 200)",
                rate_limited="count_if(status = 429)",
                invalid_json="count_if(is_invalid)",
            )
        )
    )
    store = TableStore(spark, output)
    windows_table = store.table(
        "error_windows",
        merge=upsert_by_keys("kind", "window_start"),
        schema=hourly_counts.schema,
    )
    process_available_batches(
        hourly_counts, store, "error_windows", windows_table.add_batch, "update"
    )
    return windows_table.read()


def stream_lookup_join(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join each track lookup to the first feature lookup for the same ids within an hour, in ``lookup_pairs``.

    Lookups are stored in an event log rather than in join state, so they may arrive arbitrarily late.
    Each micro-batch recomputes the join only for lookups with the same key and a nearby fetch time.
    """
    raw_responses = read_stream(spark, source, "responses", files_per_batch)
    lookup_batches = lookups.lookup_batches(
        responses.parse_bodies(raw_responses, responses.LOOKUP_KINDS)
    )
    store = TableStore(spark, output)
    event_log = EventLog(store, "lookup_log", "request_key", "fetched_at", 3600)
    schema = "response_id bigint, partner_id bigint, tracks int, enriched int"
    pairs_table = store.table(
        "lookup_pairs", merge=upsert_by_keys("response_id"), schema=schema
    )

    def join_batch(batch: DataFrame, batch_id: BatchId) -> None:
        event_log.append(batch)
        related_events = event_log.surroundings(batch)
        pairs_table.add_batch(
            lookups.join_lookups_asof(
                related_events.filter("affected OR kind = 'features'")
            ),
            batch_id,
        )

    process_available_batches(lookup_batches, store, "lookup_pairs", join_batch)
    return pairs_table.read()
