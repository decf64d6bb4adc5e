"""Test nearest-neighbour search in index cells that contain many tracks."""

import numpy as np
import pytest

from earmark import limits
from earmark.operators.boxes import BoxedPoints
from earmark.operators.geometry import Points, to_matrix
from earmark.operators.track_index import (
    Extent,
    SearchSpec,
    TrackIndex,
    select_top_matches,
)
from tests.support import FORCE_INDEX_CONF, frame, settings, collect_sorted_tuples


@pytest.mark.parametrize("count", [1, 40])
def test_bounding_box_search_matches_exhaustive_search(count):
    rng = np.random.default_rng(0)
    points = np.vstack(
        [rng.normal(size=(20_000, 4)).round(1), np.ones((3_000, 4)), [[500.0, 0, 0, 0]]]
    )
    points, centres = rng.permutation(points), np.vstack(
        [points[::100], rng.normal(size=(300, 4)).round(1) * 2]
    )
    radius = rng.choice([0, 0.1, 0.5, np.inf], len(centres))
    actual, expected = (
        points_cls(points).closest(centres, count, radius)
        for points_cls in (BoxedPoints, Points)
    )
    assert all(map(np.array_equal, actual, expected))


def test_cell_visits_per_probe_do_not_grow_with_catalog_size(spark):
    def find_nearest(probes, tracks, count):
        return Points(to_matrix(tracks["vector"])).closest(
            to_matrix(probes["vector"]), count
        )

    def count_cell_visits(catalog_size: int) -> int:
        coordinates_sql = ", ".join(f"hash(id, {axis}) / 2e9" for axis in range(12))
        tracks_df = spark.range(catalog_size).selectExpr(
            "string(id) AS id", f"array({coordinates_sql}) AS vector"
        )
        central_probe_df = spark.range(1).selectExpr(
            "id AS origin", "array_repeat(0D, 12) AS vector"
        )
        index = TrackIndex(tracks_df, Extent.of(tracks_df, 12), 2)
        # Each cell visit returns exactly one match here.
        return index.search(
            central_probe_df, SearchSpec(["origin"], 1, find_nearest)
        ).count()

    with settings(spark, FORCE_INDEX_CONF):
        assert 1 < count_cell_visits(140_000) <= count_cell_visits(70_000)


def test_probe_does_not_revisit_home_cell(spark):
    visit_count = spark.sparkContext.accumulator(0)

    def find_nearest(probes, tracks, count):
        visit_count.add(probes.num_rows)
        return Points(to_matrix(tracks["vector"])).closest(
            to_matrix(probes["vector"]), count
        )

    tracks_df = frame(
        spark,
        "id string, vector array<double>",
        [(f"t{i}", [float(i)]) for i in range(100)],
    )
    edge_probes_df = frame(
        spark,
        "origin string, vector array<double>",
        [("low", [0.25]), ("high", [98.75])],
    )
    with settings(spark, {limits.CELL_ROWS: 50, **FORCE_INDEX_CONF}):
        matches_df = TrackIndex(tracks_df, Extent.of(tracks_df, 1), 2).search(
            edge_probes_df, SearchSpec(["origin"], 1, find_nearest)
        )
    assert collect_sorted_tuples(select_top_matches(matches_df, ["origin"], 1)) == [
        ("high", "t99", 0.25, 1),
        ("low", "t0", 0.25, 1),
    ]
    assert visit_count.value == 2
