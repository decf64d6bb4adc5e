"""Test that physical plans retain the optimizations they need to scale."""

import re

import pytest

from earmark.jobs import JOBS
from earmark.operators.ordering import top_per_group
from tests.support import get_executed_plan, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


def test_response_bodies_are_filtered_at_scan_parsed_once_and_not_shuffled(
    spark, sample_tables
):
    plan = get_executed_plan(JOBS["audio_features"](spark, sample_tables))
    assert "EqualTo(kind,features)" in plan
    assert plan.count("from_json(") == 1 and plan.count("Exchange") == 1
    assert "body" not in plan.partition("Exchange")[0]


def test_library_scans_prune_unused_columns(spark, sample_tables):
    schemas = re.findall(
        r"ReadSchema: (\S+)",
        get_executed_plan(JOBS["known_tracks"](spark, sample_tables)),
    )
    assert "struct<playlist_id:string,item_pos:int,id:string>" in schemas


def test_top_per_group_applies_limit_before_shuffle(spark):
    plan = get_executed_plan(
        top_per_group(
            spark.range(9).selectExpr("id", "id % 2 AS side"), ["side"], ["id"], 2
        )
    )
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


def test_aqe_splits_skewed_join_on_popular_track(spark, tmp_path, odd_tables):
    ids_df = spark.range(0, 30_000, numPartitions=4)
    ids_df.selectExpr(
        "uuid() user_id", "string(id) playlist_id", "0 playlist_pos"
    ).write.parquet(f"{tmp_path}/places")
    ids_df.selectExpr("string(id) playlist_id", "0 item_pos", "'t1' id").write.parquet(
        f"{tmp_path}/items"
    )
    table_paths = {
        name: f"{odd_tables}/{name}.parquet"
        for name in ("catalog_tracks", "catalog_features")
    }
    table_paths |= {
        "saved_playlists": f"{tmp_path}/places",
        "saved_items": f"{tmp_path}/items",
    }
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, NO_BROADCAST_CONF | small_partition_conf):
        known_tracks_df = JOBS["known_tracks"](spark, table_paths)
        assert known_tracks_df.toArrow().num_rows == 30_000
        assert "skew=true" in get_executed_plan(known_tracks_df)


@pytest.mark.parametrize(
    "name",
    [
        "feature_statistics",
        "null_profile",
        "feature_quantiles_approx",
        "catalog_compact",
    ],
)
def test_duplicate_ids_in_both_tables_do_not_cause_join_explosion(
    spark, tmp_path, odd_tables, name
):
    table_paths = {
        table: f"{tmp_path}/{table}" for table in ("catalog_tracks", "catalog_features")
    }
    for table, path in table_paths.items():
        track_df = spark.read.parquet(f"{odd_tables}/{table}.parquet").filter(
            "id = 't1'"
        )
        track_df.selectExpr("*", "explode(sequence(1, 200000))").write.parquet(path)
    row = JOBS[name](spark, table_paths).first()
    assert (
        (row.versions == 1) if name == "catalog_compact" else (200_000**2 in tuple(row))
    )
