"""Boundary and edge case tests with hand-computed expected values."""

import json
from datetime import date

import numpy as np
import pytest
from pyspark.ml.feature import MinMaxScaler, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import expr

from earmark.functions import dates, json_text
from earmark.jobs import JOBS
from earmark.operators import catalog
from earmark.operators.libraries import Libraries
from earmark.operators.listener_models import fit_per_listener
from earmark.operators.picks import closest_unheard
from earmark.operators.scaling import Scaler
from earmark.plans import crawl
from earmark.plans.catalog import adaptive_k
from tests import handmade
from tests.support import frame, collect_rows, settings, collect_sorted_tuples


def test_is_json_accepts_only_complete_json_values(spark):
    # Synthetic malformed response bodies.
    invalid = [
        None,
        "",
        "404 Not Found",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{}}",
        '{},"a":1',
        "{'a':1}",
        "[NaN]",
        "[1,]",
    ]
    valid = [' {"a": [1, null]}\n', "[]", "null", "7", '"text"', '{"a": 1, "a": 2}']
    bodies_df = frame(spark, "body string", [(text,) for text in invalid + valid])
    actual = dict(
        collect_sorted_tuples(bodies_df.select("body", json_text.is_json("body")))
    )
    assert actual == dict.fromkeys(invalid, False) | dict.fromkeys(valid, True)


def test_concatenated_and_truncated_json_matches_strict_parser(spark):
    # Synthetic malformed response bodies. Some try to close the JSON envelope they are wrapped in for parsing.
    documents = [
        '{"items":[{"id":"p"}]}',
        '{"id":"p"}',
        '[1,{"doc":{"a":[]}}]',
        '"],\\""',
        "1",
    ]
    injections = ['],"x":[1', '],"closed":true} <html>', '],"doc":[{"items":[]}']
    injections += [']},"doc":{"a":[1', ']},"x":{"a":[1', "]}}"]
    prefixes = [text[:end] for text in documents for end in range(len(text) + 1)]
    suffixes = [
        text[start:] for text in documents for start in range(len(text) + 1)
    ] + injections

    def get_expected_row(text: str) -> tuple:
        try:
            value = json.loads(text)
        except ValueError:
            return text, False, None
        return (
            text,
            True,
            (
                value["id"]
                if isinstance(value, dict) and isinstance(value.get("id"), str)
                else None
            ),
        )

    bodies = sorted({prefix + suffix for prefix in prefixes for suffix in suffixes})
    bodies_df = frame(spark, "body string", [(body,) for body in bodies])
    actual_df = bodies_df.select(
        "body", json_text.is_json("body"), json_text.string_field("body", "id")
    )
    assert collect_sorted_tuples(actual_df) == list(map(get_expected_row, bodies))
    parsed_df = bodies_df.filter(
        json_text.parse_json_strict(
            "body", "struct<items array<struct<id string>>>"
        ).isNotNull()
    )
    assert all(
        get_expected_row(body)[1] for (body,) in collect_sorted_tuples(parsed_df)
    )


def test_week_of_month_boundaries(spark):
    expected_weeks = {
        date(2024, 1, 7): 1,
        date(2024, 1, 8): 2,
        date(2024, 2, 28): 4,
        date(2024, 2, 29): 5,
    }
    expected_weeks[date(2024, 12, 31)] = 5
    days_df = frame(spark, "day date", [(day,) for day in expected_weeks])
    assert (
        dict(collect_sorted_tuples(days_df.select("day", dates.week_of_month("day"))))
        == expected_weeks
    )


def test_pagination_boundaries(spark, tmp_path):
    offsets = {"0": [0], "100": [0], "101": [0, 100], "250": [0, 100, 200]}
    pages = [handmade.make_page(total, [], int(total)) for total in offsets]
    source = handmade.write_tables(
        tmp_path, responses=[handmade.make_listing("ann", list(offsets)), *pages]
    )
    planned_df = crawl.plan_pages(spark, source).select(
        "playlist_id", "page_offset", "landed"
    )
    assert collect_sorted_tuples(planned_df) == [
        (total, offset, offset == 0) for total in offsets for offset in offsets[total]
    ]


def test_batch_size_and_cluster_count_boundaries(spark, tmp_path):
    sizes = (1, 10, 11, 50, 51)
    source = handmade.write_tables(
        tmp_path,
        saved_playlists=[(str(size), str(size), 0) for size in (0, *sizes)],
        saved_items=[
            (str(size), pos - 3, f"t{pos}", None)
            for size in sizes
            for pos in range(size)
        ],
    )
    batches = collect_sorted_tuples(
        crawl.plan_id_batches(spark, source).select("user_id", "batch", "id_count")
    )
    assert batches == [
        ("1", 0, 1),
        ("10", 0, 10),
        ("11", 0, 11),
        ("50", 0, 50),
        ("51", 0, 50),
        ("51", 1, 1),
    ]
    cluster_counts = collect_sorted_tuples(
        adaptive_k(spark, source).select("entries", "k_wanted", "k")
    )
    assert cluster_counts == [(1, 1, 0), (10, 1, 0), (11, 2, 0), (50, 5, 0), (51, 6, 0)]


def test_playlist_limit_can_be_disabled(spark):
    playlists_df = frame(
        spark,
        "user_id string, playlist_id string, playlist_pos int",
        [("ann", "p", 49), ("ann", "p", 50)],
    )
    items_df = frame(
        spark,
        "playlist_id string, item_pos int, id string",
        [("p", pos, "t") for pos in (0, 0, 63, 64)],
    )
    assert collect_sorted_tuples(
        Libraries.from_saved(playlists_df, items_df).holdings()
    ) == [("ann", "t", 3)]
    assert collect_sorted_tuples(
        Libraries.from_saved(playlists_df, items_df, max_playlists=None).holdings()
    ) == [("ann", "t", 6)]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("method", "varied", "constant"),
    [
        ("zscore", [-0.7385, -0.3693, -0.3693, 1.4771], 0.0),
        ("unit_std", [0.3693, 0.7385, 0.7385, 2.5849], 0.0),
        ("minmax", [0, 0.1667, 0.1667, 1], 0.5),
    ],
)
def test_scaler_handles_varying_constant_and_non_finite_values(
    spark, ansi, method, varied, constant
):
    values = [1.0, 2.0, 2.0, 7.0, None, handmade.NAN, -handmade.INF]
    df = frame(
        spark,
        "n int, x double, same double",
        [(n, x, 0.1) for n, x in enumerate(values)],
    ).repartition(3)
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        _, scaled_x, scaled_constant = zip(
            *collect_sorted_tuples(Scaler.fit(df, ["x", "same"]).transform(df, method))
        )
    assert (
        scaled_x[:4] == pytest.approx(varied, abs=1e-4)
        and set(scaled_x[4:]) == {None}
        and set(scaled_constant) == {constant}
    )


def test_scaler_vectors_match_mllib(spark):
    df = spark.range(50).selectExpr("sin(id) AS a", "id * id AS b", "3 AS c")
    scaler = Scaler.fit(df, df.columns)
    features = df.columns
    mllib_df = VectorAssembler(inputCols=features, outputCol="raw").transform(df)
    estimators = {
        "unit_std": StandardScaler(),
        "zscore": StandardScaler(withMean=True),
        "minmax": MinMaxScaler(),
    }
    for method, estimator in estimators.items():
        mllib_df = (
            estimator.setInputCol("raw")
            .setOutputCol(method)
            .fit(mllib_df)
            .transform(mllib_df)
        )
    for method in ("raw", *estimators):
        comparison_df = mllib_df.select(
            expr(scaler.vector(features, method)), vector_to_array(method)
        )
        np.testing.assert_allclose(
            *zip(*collect_sorted_tuples(comparison_df)), atol=1e-12
        )


def test_upsert_matches_columns_by_name(spark):
    existing_df, updates_df = (
        spark.createDataFrame(
            handmade.make_input_table("catalog_features", [row])
        ).selectExpr("*", "1L AS popularity")
        for row in (
            handmade.make_audio_features("t"),
            handmade.make_audio_features("t", tempo=1.0),
        )
    )
    (row,) = collect_rows(
        catalog.upsert(existing_df, updates_df.select(*updates_df.columns[::-1]))
    )
    assert row == handmade.make_audio_features(
        "t", tempo=1.0, popularity=1, source="fresh", in_catalog=True
    )


def test_single_cluster_centroid_is_weighted_mean(spark):
    schema = "user_id string, id string, vector array<double>, weight bigint"
    training_df = frame(spark, schema, [("ann", "a", [0.0], 2), ("ann", "b", [3.0], 1)])
    model_df = fit_per_listener(
        training_df,
        frame(spark, "user_id string, k_wanted int", [("ann", 1)]),
        1,
        seed=4,
    )
    assert collect_sorted_tuples(model_df) == [("ann", 0, 1, [1.0], 3, 3)]


def test_picks_are_ranked_by_distance_to_assigned_centroid(spark):
    vectors = {
        "c2": [1, -1],
        "c1": [1, 1],
        "c3": [4, 0],
        "d1": [11, 0.5],
        "d2": [13, 0],
        "d3": [7, 0],
        "own": [1, 0],
    }
    tracks_df = frame(spark, "id string, vector array<double>", vectors.items())
    centroids = [("ann", 0, [1, 0]), ("ann", 1, [11, 0])]
    model_df = frame(
        spark, "user_id string, cluster int, centroid array<double>", centroids
    )
    picks_df = closest_unheard(
        model_df,
        tracks_df.filter("id = 'own'").selectExpr("'ann' AS user_id", "*"),
        tracks_df,
        2,
        2,
    )
    assert collect_sorted_tuples(picks_df.drop("user_id")) == [
        (0, 1, "c1", 1),
        (0, 2, "c2", 1),
        (1, 1, "d1", 0.5),
        (1, 2, "d2", 2),
    ]


@pytest.mark.parametrize(
    ("name", "options"),
    [
        ("plan_id_batches", {"batch_size": 0}),
        ("similar_tracks_approx", {"reach": 1.5}),
    ],
)
def test_invalid_options_raise_value_error(spark, empty_tables, name, options):
    with pytest.raises(ValueError, match="at least 1"):
        JOBS[name](spark, empty_tables, **options)
