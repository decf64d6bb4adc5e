"""Tests that streaming results match batch results regardless of arrival order, restarts and crashes."""

import random
import shutil
from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from earmark.jobs import JOBS
from earmark.schemas import TABLE_SCHEMAS, TASTE_FEATURES
from earmark.sources.tables import TableStore, StoredTable
from earmark.streaming import alerts
from earmark.streaming.runner import EventLog
from tests import brute_force, handmade
from tests.support import (
    assert_same_rows,
    run_reference_query,
    frame,
    collect_rows,
    settings,
    collect_sorted_tuples,
)

STREAMED_TABLES = {
    "stream_page_ingest": ["responses"],
    "stream_track_upsert": ["responses"],
    "stream_lookup_join": ["responses"],
    "stream_error_windows": ["responses"],
    "stream_feature_moments": ["catalog_features"],
    "stream_library_sizes": ["saved_items"],
    "stream_publish_timeouts": ["run_requests", "publish_receipts"],
}


class LandingZone:
    """Test inputs in which each streamed table is shuffled and split into three files, written on demand."""

    def __init__(self, input_dir: str, landing_dir: Path, streamed_tables: list[str]):
        self.source = {name: f"{input_dir}/{name}.parquet" for name in TABLE_SCHEMAS}
        self._deliveries = {}
        for name in streamed_tables:
            table = pq.read_table(self.source[name])
            shuffled_indices = random.Random(name).sample(
                range(table.num_rows), table.num_rows
            )
            self._deliveries[name] = [
                table.take(shuffled_indices[part::3]) for part in range(3)
            ]
            self.source[name] = landing_dir / name
            self.source[name].mkdir()

    def deliver(self, *parts: int) -> None:
        for name, splits in self._deliveries.items():
            for part in parts:
                pq.write_table(splits[part], self.source[name] / f"{part}.parquet")


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


def run_with_simulated_crash(spark, job_name, landing_zone, output_dir, monkeypatch):
    """Crash after the second micro-batch is written but before Spark commits it, then add the third file and restart."""

    def add_batch_then_crash(
        table, batch_df, batch_id, original_add_batch=StoredTable.add_batch
    ):
        original_add_batch(table, batch_df, batch_id)
        if batch_id.number == 1:
            raise InterruptedError("made-up crash")

    landing_zone.deliver(0, 1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(StoredTable, "add_batch", add_batch_then_crash)
        JOBS[job_name](spark, landing_zone.source, output_dir, files_per_batch=1)
    landing_zone.deliver(2)
    return JOBS[job_name](spark, landing_zone.source, output_dir, files_per_batch=1)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, odd_tables, tmp_path, monkeypatch, name
):
    landing_zone = LandingZone(odd_tables, tmp_path, STREAMED_TABLES[name])
    output_dir = tmp_path / "out"
    assert_same_rows(
        run_with_simulated_crash(spark, name, landing_zone, output_dir, monkeypatch),
        run_reference_query(odd_tables, name),
    )
    assert_same_rows(
        JOBS[name](spark, landing_zone.source, output_dir),
        run_reference_query(odd_tables, name),
    )


@pytest.mark.parametrize("copied", ["latest_tracks", "_progress"])
def test_stream_fails_on_table_and_checkpoint_mismatch(
    spark, odd_tables, tmp_path, copied
):
    landing_zone = LandingZone(odd_tables, tmp_path, ["responses"])
    landing_zone.deliver(0)
    JOBS["stream_track_upsert"](spark, landing_zone.source, tmp_path / "old")
    shutil.copytree(tmp_path / "old" / copied, tmp_path / "new" / copied)
    landing_zone.deliver(1)
    with pytest.raises(StreamingQueryException, match="StreamMismatchError"):
        JOBS["stream_track_upsert"](spark, landing_zone.source, tmp_path / "new")


def test_event_log_prunes_date_partitions_and_keys_for_batch(spark, tmp_path):
    def make_events_df(*events):
        rows = [(key, handmade.at(3600 * hours)) for key, hours in events]
        return frame(spark, "key string, moment timestamp_ntz", rows)

    event_log = EventLog(TableStore(spark, tmp_path), "log", "key", "moment", 3600)
    event_log.append(
        make_events_df(*((key, 10 + 24 * day) for key in "ab" for day in range(20)))
    )
    batch_df = make_events_df(("a", 10.2), ("b", 10.2 + 24 * 19))
    assert [
        partition_dir[-10:] for partition_dir in event_log.folders_near(batch_df)
    ] == ["2024-03-10", "2024-03-29"]
    assert_same_rows(
        event_log.surroundings(batch_df).filter("affected").drop("affected"),
        make_events_df(("a", 10), ("b", 10 + 24 * 19)),
    )


def test_top_picks_are_independent_of_batching_and_crashes(
    spark, odd_tables, tmp_path, monkeypatch
):
    landing_zone = LandingZone(odd_tables, tmp_path, ["catalog_features"])
    # The scaler is fitted only on the first run, so that run must see the full catalog.
    landing_zone.deliver(2)
    picks_df = run_with_simulated_crash(
        spark, "stream_top_picks", landing_zone, tmp_path / "out", monkeypatch
    )
    assert_same_rows(picks_df, run_reference_query(odd_tables, "stream_top_picks"))

    # This outlier would shift the catalog statistics, but a resumed stream reuses the original scaler.
    rows_with_outlier = [
        *handmade.make_edge_case_rows()["catalog_features"],
        handmade.make_audio_features("no audio", tempo=-9e3),
    ]
    pq.write_table(
        handmade.make_input_table("catalog_features", rows_with_outlier),
        landing_zone.source["catalog_features"] / "3.parquet",
    )
    assert_same_rows(
        JOBS["stream_top_picks"](spark, landing_zone.source, tmp_path / "out"), picks_df
    )


def test_streaming_kmeans_processes_each_entry_exactly_once(
    spark, odd_tables, tmp_path, monkeypatch
):
    landing_zone = LandingZone(odd_tables, tmp_path, ["saved_items"])
    result_df = run_with_simulated_crash(
        spark, "stream_kmeans_update", landing_zone, tmp_path / "out", monkeypatch
    )
    updated_models = brute_force.group_rows(
        collect_rows(result_df), "user_id", "cluster"
    )
    initial_models = brute_force.group_rows(
        run_reference_query(odd_tables, "usable_centroids"), "user_id", "cluster"
    )
    tracks_by_user = brute_force.group_rows(
        run_reference_query(odd_tables, "known_tracks"), "user_id"
    )
    vectors = brute_force.vectors_by_id(
        run_reference_query(odd_tables, "clean_catalog"), TASTE_FEATURES
    )
    assert updated_models.keys() == initial_models.keys()
    for user_id, clusters in updated_models.items():
        entry_vectors = [
            vectors[row["id"]]
            for row in tracks_by_user.get(user_id, [])
            for _ in range(row["weight"])
        ]
        assert {row["total_absorbed"] for row in clusters} == {
            sum(row["absorbed"] for row in clusters),
            len(entry_vectors),
        }
        weighted_sum = sum(
            (row["absorbed"] + 1) * np.array(row["centroid"]) for row in clusters
        )
        assert weighted_sum == pytest.approx(
            np.sum(
                entry_vectors + [row["centroid"] for row in initial_models[user_id]],
                axis=0,
            )
        )
        for row, initial_row in zip(clusters, initial_models[user_id], strict=True):
            assert row["cluster"] == initial_row["cluster"] and (
                row["absorbed"] or row["centroid"] == initial_row["centroid"]
            )


def test_alert_fires_at_deadline_and_is_retracted_by_late_receipt(spark, tmp_path):
    source = {
        "run_requests": tmp_path / "runs.parquet",
        "publish_receipts": tmp_path / "receipts",
    }
    source["publish_receipts"].mkdir()
    pq.write_table(
        handmade.make_input_table("run_requests", [(1, "ann", handmade.START_TIME)]),
        source["run_requests"],
    )
    deadline = handmade.at(3600)

    def collect_alerts_at(now):
        return collect_sorted_tuples(
            alerts.stream_publish_timeouts(spark, source, tmp_path / "out", now=now)
        )

    assert collect_alerts_at(deadline - timedelta(seconds=1)) == []
    assert collect_alerts_at(deadline) == [(1, "ann", deadline, 0, None)]
    late_receipt = handmade.make_input_table(
        "publish_receipts", [(1, 1, "add", "p", 201, deadline, None)]
    )
    pq.write_table(late_receipt, source["publish_receipts"] / "late.parquet")
    assert collect_alerts_at(deadline) == []
