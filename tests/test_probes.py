"""Test the compute and memory cost of probes."""

import numpy as np
import pyarrow as pa

from earmark.operators import probes
from earmark.operators.geometry import Points, to_vector_column


def test_probe_skips_many_heard_tracks_without_full_tile_scan(monkeypatch):
    points = np.arange(2_000.0)[:, None]
    tracks = pa.table(
        {
            "id": [f"t{i:04}" for i in range(len(points))],
            "vector": to_vector_column(points),
        }
    )
    model = pa.table(
        {
            "user_id": ["ann"],
            "cluster": [0],
            "left_parts": [1],
            "right_parts": [1],
            "centroid": [[0.0]],
        }
    )
    probe_table = probes.make_probe_builder(128, 1_024, points[[0, -1]])(
        model, tracks[:100]
    )
    monkeypatch.delattr(Points, "around")
    assert list(
        probes.candidates(
            probe_table.append_column("radius", [[np.inf]]), tracks, 2
        ).point
    ) == [100, 101]
