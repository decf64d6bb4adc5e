"""Tests for input readers and StoredTable guarantees."""

import json
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from earmark.jobs import JOBS
from earmark.schemas import TABLE_SCHEMAS
from earmark.sources import scratch, tables
from earmark.sources.inputs import MissingColumnError, read_table
from earmark.sources.tables import (
    BatchId,
    StoredTable,
    StreamMismatchError,
    upsert_by_keys,
)
from tests import handmade
from tests.support import (
    assert_same_rows,
    run_reference_query,
    frame,
    collect_rows,
    collect_sorted_tuples,
)

FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 8)


def deliver(base_dir, **tables_by_name) -> dict[str, str]:
    for name, table in tables_by_name.items():
        (base_dir / f"week {name}+1").mkdir()
        pq.write_table(table, base_dir / f"week {name}+1" / "part.parquet")
    return {"catalog_features": f"{base_dir}/*"}


def test_glob_read_matches_columns_by_name(spark, tmp_path):
    rows = [
        handmade.make_audio_features("a"),
        handmade.make_audio_features("b", tempo=None),
    ]
    table_a, table_b = (
        handmade.make_input_table("catalog_features", [row]) for row in rows
    )
    source = deliver(
        tmp_path,
        a=table_a,
        b=table_b.select(table_b.column_names[::-1]).append_column("extra", [[1]]),
    )
    assert (
        collect_rows(read_table(spark, source, "catalog_features").orderBy("id"))
        == rows
    )


def test_missing_column_error_reports_file_and_column(spark, tmp_path):
    table = handmade.make_input_table(
        "catalog_features", [handmade.make_audio_features("a")]
    )
    source = deliver(tmp_path, a=table, b=table.drop_columns("tempo"), c=table)
    with pytest.raises(MissingColumnError, match="week b.*tempo"):
        read_table(spark, source, "catalog_features")


@pytest.mark.parametrize("name", ["stream_feature_moments"])
def test_missing_catalog_column_fails_job_before_write(
    spark, odd_tables, tmp_path, name
):
    source = {table: f"{odd_tables}/{table}.parquet" for table in TABLE_SCHEMAS}
    source |= deliver(
        tmp_path,
        a=pq.read_table(source["catalog_features"]).drop_columns(
            ["id", "key", "tempo"]
        ),
    )
    with pytest.raises(MissingColumnError, match="id, key, tempo"):
        JOBS[name](spark, source, tmp_path / "out")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("name", ["page_items", "stream_error_windows"])
def test_reads_responses_from_json_lines(spark, odd_tables, tmp_path, name):
    rows = pq.read_table(f"{odd_tables}/responses.parquet").to_pylist()
    (tmp_path / "landed.jsonl").write_text(
        "\n".join(json.dumps(row, default=datetime.isoformat) for row in rows)
    )
    assert_same_rows(
        JOBS[name](spark, {"responses": tmp_path / "landed.jsonl"}),
        run_reference_query(odd_tables, name),
    )


def test_missing_location_error_reports_table_name(spark):
    with pytest.raises(ValueError, match="saved_items"):
        read_table(spark, {}, "saved_items")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.mark.parametrize("configured", [None, "hdfs:///scratch"])
def test_local_session_creates_checkpoint_dir_only_if_not_configured(configured):
    checkpoint_dirs = []
    spark_context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    shared_dir = scratch.get_shared_folder(
        SimpleNamespace(
            sparkContext=spark_context, conf={"spark.checkpoint.dir": configured}
        )
    )
    assert checkpoint_dirs == [shared_dir] and (
        shared_dir == configured if configured else Path(shared_dir).is_dir()
    )


def test_failed_write_preserves_previous_version(spark, tmp_path):
    path = f"{tmp_path}/odd [name]"
    StoredTable(spark, path).replace(spark.range(3))
    failing_df = spark.range(50).selectExpr(
        "IF(id = 49, raise_error('made-up failure'), id) AS id"
    )
    with pytest.raises(Exception, match="made-up failure"):
        StoredTable(spark, path).replace(failing_df)
    original_df = StoredTable(spark, path).read()
    updated_table = StoredTable(spark, path).replace(original_df.filter("id > 0"))
    assert (
        collect_sorted_tuples(original_df),
        collect_sorted_tuples(updated_table.read()),
    ) == ([(0,), (1,), (2,)], [(1,), (2,)])
    assert len(updated_table.superseded()) == 1


def test_date_partitions_are_overwritten_and_upserted_independently(spark, tmp_path):
    def open_table():
        return StoredTable(
            spark, str(tmp_path), dated=True, merge=upsert_by_keys("user_id", "as_of")
        )

    def make_df(*rows):
        return frame(spark, "user_id string, n int, as_of date", rows)

    open_table().replace(
        make_df(("ann", 1, FIRST), ("bob", 1, FIRST), ("ann", 1, SECOND))
    )
    open_table().replace(make_df(("bob", 2, SECOND)))
    open_table().amend(make_df(("ann", 3, FIRST)), FIRST)
    assert collect_sorted_tuples(open_table().read()) == [
        ("ann", 3, FIRST),
        ("bob", 1, FIRST),
        ("bob", 2, SECOND),
    ]
    open_table().replace(make_df(), FIRST)
    assert (
        collect_sorted_tuples(open_table().read()),
        collect_sorted_tuples(open_table().read(FIRST)),
    ) == ([("bob", 2, SECOND)], [])


def test_batch_writes_are_idempotent_and_periodically_compacted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "_BATCHES_PER_FULL_VERSION", 3)
    table = StoredTable(
        spark, str(tmp_path), merge=lambda df: df.selectExpr("sum(n) AS n")
    )
    for batch_number in (0, 1, 1, 2, 3, 3, 4):
        table.add_batch(
            frame(spark, "n bigint", [(10**batch_number,)]),
            BatchId("a-1", batch_number),
        )
    assert (
        collect_sorted_tuples(table.read()) == [(11111,)]
        and len(table.superseded()) == 3
    )
    for mismatched_batch_id in (
        BatchId("b-2", 0),
        BatchId("b-2", 5),
        BatchId("a-1", 6),
    ):
        with pytest.raises(StreamMismatchError):
            table.add_batch(frame(spark, "n bigint", [(1,)]), mismatched_batch_id)


def test_reading_unwritten_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()
