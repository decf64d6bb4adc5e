"""Test that approximate jobs stay within their documented error bounds."""

from collections import Counter

import numpy as np
import pytest

from earmark import limits
from earmark.operators import profiling
from earmark.operators.cell_map import CellMap
from earmark.operators.libraries import Libraries
from earmark.plans import catalog, features, scoring
from earmark.schemas import FEATURES, TASTE_FEATURES
from tests import brute_force
from tests.support import (
    FORCE_INDEX_CONF,
    assert_same_rows,
    run_reference_query,
    collect_rows,
    run_sql,
    sample_folder,
    settings,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("scalable_plans")

# Limits low enough to force an index search over many cells, even on the test catalog.
SMALL_CELL_INDEX_CONF = {**FORCE_INDEX_CONF, limits.CELL_ROWS: 64}


@pytest.fixture(scope="module")
def larger_tables() -> str:
    return sample_folder("sf0.01")


def check_neighbours(rows, vectors, min_recall):
    neighbours = brute_force.group_rows(rows, "id", "rank")
    ids = list(vectors)
    points = np.array(list(vectors.values()))
    assert neighbours.keys() == vectors.keys()
    num_correct = 0
    for track, point in zip(ids, points):
        kth_distance = np.sort(np.linalg.norm(points - point, axis=1))[5]
        ranked = [(row["distance"], row["neighbour_id"]) for row in neighbours[track]]
        assert (
            ranked == sorted(ranked)
            and len({neighbour for _, neighbour in ranked} - {track}) == 5
        )
        assert all(
            abs(distance - np.linalg.norm(vectors[neighbour] - point)) < 1e-9
            for distance, neighbour in ranked
        )
        num_correct += sum(distance <= kth_distance + 1e-9 for distance, _ in ranked)
    assert num_correct >= min_recall * len(rows)


def test_similar_tracks_meet_minimum_recall(spark, larger_tables):
    with settings(spark, SMALL_CELL_INDEX_CONF):
        actual = collect_rows(scoring.similar_tracks_approx(spark, larger_tables))
    check_neighbours(
        actual,
        brute_force.vectors_by_id(
            run_reference_query(larger_tables, "clean_catalog"), TASTE_FEATURES
        ),
        0.9,
    )


@pytest.mark.parametrize(
    "job", [scoring.top_picks_approx, scoring.similar_tracks_approx]
)
def test_approximate_results_are_independent_of_direct_probe_limit(
    spark, sample_tables, job
):
    results = []
    for probe_limit in (1, 10**9):
        with settings(spark, {limits.CELL_ROWS: 8, limits.DIRECT_PROBES: probe_limit}):
            results.append(collect_rows(job(spark, sample_tables, reach=0.1)))
    assert_same_rows(*results)
    assert collect_sorted_tuples(results[0]) != collect_sorted_tuples(
        job(spark, sample_tables, reach=1.0)
    )


def test_layered_trees_keep_cell_sizes_balanced(spark):
    tracks_df = spark.range(20_000).selectExpr(
        "id", "array(double(hash(id)), double(hash(id, 1))) AS vector"
    )
    with settings(spark, {limits.TREE_LEVELS: 2}):
        cell_map = CellMap.fit(tracks_df, 20_000, 2, levels=5)
        sizes = dict(
            collect_sorted_tuples(
                cell_map.with_home_cell(tracks_df).groupBy("cell").count()
            )
        )
    assert (
        len(cell_map.lower) == 2
        and sorted(sizes) == list(range(32, 64))
        and max(sizes.values()) < 1.3 * 20_000 / 32
    )


@pytest.mark.parametrize("tree_levels", [12, 2])
def test_similar_tracks_are_exact_at_full_reach(spark, odd_tables, tree_levels):
    with settings(
        spark,
        {**SMALL_CELL_INDEX_CONF, limits.CELL_ROWS: 4, limits.TREE_LEVELS: tree_levels},
    ):
        actual = collect_rows(
            scoring.similar_tracks_approx(spark, odd_tables, reach=1.0)
        )
    check_neighbours(
        actual,
        brute_force.vectors_by_id(
            run_reference_query(odd_tables, "clean_catalog"), TASTE_FEATURES
        ),
        1.0,
    )


def check_percentile(row, values):
    target_rank = len(values) * row["pct"] / 100
    tolerance = 0.001 * len(values) + 1
    min_rank = np.searchsorted(values, row["estimate"]) + 1
    max_rank = np.searchsorted(values, row["estimate"], "right")
    assert (
        row["n"] == len(values)
        and min_rank <= max_rank
        and min_rank <= target_rank + tolerance
        and max_rank >= target_rank - tolerance
    )


def test_percentiles(spark, tables):
    joined = run_reference_query(tables, "catalog_inner")
    estimates = collect_rows(features.feature_quantiles_approx(spark, tables))
    assert (
        len({(row["feature"], row["pct"]) for row in estimates})
        == len(estimates)
        == 7 * len(FEATURES)
    )
    for row in estimates:
        values = np.array([track[row["feature"]] for track in joined], dtype=float)
        check_percentile(row, np.sort(values[np.isfinite(values)]))


def test_weighted_percentiles_on_large_input(spark):
    df = spark.range(60_000).selectExpr(
        "sqrt(id) AS x", "IF(id = 777, 90001, id % 7) AS weight"
    )
    table = df.toArrow()
    for row in collect_rows(
        profiling.estimate_weighted_percentiles(df, ["x"], features.PERCENTILES)
    ):
        check_percentile(
            row, np.sort(np.repeat(table["x"].to_numpy(), table["weight"].to_numpy()))
        )


def test_track_reach(spark, tables):
    entries = brute_force.group_rows(run_reference_query(tables, "saved_entries"), "id")
    entries.pop(None, None)
    reach = collect_sorted_tuples(catalog.track_reach_approx(spark, tables))
    assert [row[:2] for row in reach] == sorted(
        (track, len(rows)) for track, rows in entries.items()
    )
    for track, _, listener_count in reach:
        assert listener_count == pytest.approx(
            len({row["user_id"] for row in entries[track]}), rel=0.05, abs=1
        )


def test_track_reach_deduplicates_listeners_across_playlists(spark):
    playlists_df = spark.range(90_000).selectExpr(
        "string(id % 60000) AS user_id", "string(id div 45000) AS playlist_id"
    )
    items_df = spark.range(2).selectExpr(
        "string(id) AS playlist_id", "0 AS item_pos", "'hit' AS id"
    )
    assert collect_sorted_tuples(Libraries(playlists_df, items_df).track_reach()) == [
        ("hit", 90_000, pytest.approx(60_000, rel=0.05))
    ]


def test_frequent_tracks(spark, tables):
    counts = Counter(
        row["id"]
        for row in run_sql(
            tables, "SELECT DISTINCT * FROM saved_items WHERE id IS NOT NULL"
        )
    )
    expected = [
        (track, count, counts.total())
        for track, count in counts.items()
        if count >= 0.01 * counts.total()
    ]
    assert expected and collect_sorted_tuples(
        catalog.frequent_tracks_approx(spark, tables, share=0.01)
    ) == sorted(expected)
