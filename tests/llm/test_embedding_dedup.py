"""Tests for embedding deduplication against a brute-force reference, and for index recall."""

import numpy as np
import pytest

from earmark.llm import jobs
from earmark.llm.cells import BLOCK_ROWS
from earmark.llm.embedding_dedup import WAVE_ROWS, group_similar_embeddings
from earmark.llm.spherical import SphericalIndex, normalize_rows
from tests.llm import corpus
from tests.support import frame, collect_rows, settings, collect_sorted_tuples

NAN, INF = float("nan"), float("inf")


def make_embeddings_df(spark, rows):
    conflicting_columns = (
        f"'{name}' AS {name}" for name in ("node", "copies", "digest", "cells", "kept")
    )
    return frame(spark, "vec_id bigint, embedding array<double>", rows).selectExpr(
        "*", *conflicting_columns
    )


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    group_ids = corpus.min_id_per_component(
        list(range(len(unit_vectors))), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()), group_id, vec_id == group_id)
        for vec_id, group_id in enumerate(group_ids)
    ]


def make_vectors_at_cosine(unit_vectors: np.ndarray, cosine: float, rng) -> np.ndarray:
    noise = rng.normal(size=unit_vectors.shape)
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * normalize_rows(
        noise - (noise * unit_vectors).sum(1, keepdims=True) * unit_vectors
    )


@pytest.mark.parametrize("block_rows", [2_048, 60])
def test_matches_brute_force_with_chains_duplicates_and_skew(spark, block_rows):
    rng = np.random.default_rng(0)
    base = normalize_rows(rng.normal(size=(300, 16)))
    neighbors = make_vectors_at_cosine(base[:80], 0.951, rng)
    hot_cluster = np.repeat(base[:1], 250, axis=0)
    parts = [
        base,
        neighbors,
        3 * make_vectors_at_cosine(neighbors, 0.97, rng),
        make_vectors_at_cosine(base[100:150], 0.949, rng),
        base[:9],
        hot_cluster[:30],
    ]
    vectors = rng.permutation(
        np.vstack(
            [
                *parts,
                make_vectors_at_cosine(hot_cluster, 0.995, rng),
                make_vectors_at_cosine(hot_cluster[:60], 0.96, rng),
            ]
        )
    )
    with settings(spark, {BLOCK_ROWS: block_rows}):
        result_df = group_similar_embeddings(
            make_embeddings_df(spark, enumerate(vectors.tolist())),
            cell_rows=50,
            recall=1.0,
        )
    assert collect_sorted_tuples(result_df) == brute_force_dedup(vectors)


def test_recall_at_similarity_threshold_with_two_level_index(spark):
    rng = np.random.default_rng(1)
    base = normalize_rows(rng.normal(size=(1_000, 64)))
    vectors = np.vstack([base, make_vectors_at_cosine(base, 0.9501, rng)])
    actual = collect_rows(
        group_similar_embeddings(
            make_embeddings_df(spark, enumerate(vectors.tolist())),
            cell_rows=6,
            sample_rows=500,
        )
    )
    assert {row["n_links"] for row in actual} <= {0, 1} and np.mean(
        [row["n_links"] for row in actual]
    ) >= 0.99


def test_each_shuffle_stays_below_twice_the_input_size(spark, monkeypatch):
    rng = np.random.default_rng(3)
    base = normalize_rows(rng.normal(size=(400, 16)))
    vectors = np.vstack([base, make_vectors_at_cosine(base, 0.98, rng)])
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    shuffle_row_counts = []
    original_repartition = type(embeddings_df).repartition

    def repartition_spy(df, *args):
        shuffle_row_counts.append(df.count())
        return original_repartition(df, *args)

    monkeypatch.setattr(type(embeddings_df), "repartition", repartition_spy)
    with settings(spark, {WAVE_ROWS: 1}):
        result_df = group_similar_embeddings(embeddings_df, cell_rows=10)
    assert collect_sorted_tuples(result_df) == brute_force_dedup(vectors)
    assert max(shuffle_row_counts) < 2 * len(vectors) < sum(shuffle_row_counts)


def test_index_supports_more_cells_than_sample_rows():
    rng = np.random.default_rng(2)
    sample, queries = (normalize_rows(rng.normal(size=(1_000, 32))) for _ in range(2))
    index = SphericalIndex.fit(sample, 100_000, threshold=0.95, recall=0.95, seed=0)
    query_cells = index.cells(queries)
    neighbor_cells = index.cells(make_vectors_at_cosine(queries, 0.95, rng))
    assert (
        len(index.levels) == 3
        and len(np.unique(query_cells)) > 0.8 * query_cells.size
        and not len(index.anchors)
    )
    assert (
        np.mean(
            [
                bool(set(left) & set(right))
                for left, right in zip(query_cells, neighbor_cells)
            ]
        )
        >= 0.9
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, NAN], [1.0, INF]] * 2
    valid_rows = [
        (20, [1e300, 0.0]),
        (21, [5e-324, 0.0]),
        (None, [1.0, 0.01]),
        (22, [0.0, 1.0]),
        (22, [0.0, 1.0]),
    ]
    mixed_dim_rows = [(30, [1.0, 0.0, 0.0]), (31, [1.0, 0.1, 0.0]), (32, [-1.0])]
    assert collect_sorted_tuples(
        group_similar_embeddings(
            make_embeddings_df(
                spark, [*enumerate(invalid_vectors), *valid_rows, *mixed_dim_rows]
            )
        )
    ) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        *[(20, 2, 20, True), (21, 2, 20, False), (22, 1, 22, True), (22, 1, 22, True)],
        *[
            (30, 1, 30, True),
            (31, 1, 30, False),
            (32, 0, 32, True),
            (None, 2, 20, False),
        ],
    ]


def test_empty_table(spark):
    assert collect_rows(group_similar_embeddings(make_embeddings_df(spark, []))) == []


def test_job_on_sample_embeddings(spark, sample_tables):
    rows = sorted(
        corpus.read_sample_rows(sample_tables, "embeddings"),
        key=lambda row: row["vec_id"],
    )
    expected = brute_force_dedup(np.array([row["embedding"] for row in rows]))
    assert (
        collect_sorted_tuples(jobs.near_duplicate_embeddings(spark, sample_tables))
        == expected
    )
