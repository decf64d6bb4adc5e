"""Feature profiling: moments, percentiles, missing values, outliers, correlations and drift."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earmark.functions.features import (
    all_finite,
    finite_or_null,
    is_finite,
    unpivot_features,
    vector,
)
from earmark.functions.sql import named_exprs
from earmark.operators.scaling import Scaler
from earmark.schemas import AUDIO_FEATURES, FEATURES

# Value ranges that scaling assumes; key, time_signature and tempo are unconstrained.
VALID_RANGES = {
    "mode": "IN (0, 1)",
    "acousticness": "BETWEEN 0 AND 1",
    "danceability": "BETWEEN 0 AND 1",
    "energy": "BETWEEN 0 AND 1",
    "instrumentalness": "BETWEEN 0 AND 1",
    "liveness": "BETWEEN 0 AND 1",
    "loudness": "<= 0",
    "speechiness": "BETWEEN 0 AND 1",
    "valence": "BETWEEN 0 AND 1",
}

# A percentile's relative rank error is at most 1 / _SKETCH_ACCURACY + 1 / (2 * _SKETCH_POINTS).
_SKETCH_ACCURACY = 5_000
_SKETCH_POINTS = 2_000


def _build_feature_names_df(frame: DataFrame, features: Sequence[str]) -> DataFrame:
    quoted_names = ", ".join(f"'{name}'" for name in features)
    return frame.sparkSession.sql(f"SELECT explode(array({quoted_names})) AS feature")


def _split_weights_by_power_of_two(
    frame: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Split each row's ``weight`` into powers of two and replace non-finite values with null.

    Spark's moment and sketch aggregates do not support weights. They can instead run on each of the
    resulting equal-weight buckets (at most 63), and the partial results can then be merged.
    """
    return (
        frame.selectExpr("*", "explode(sequence(0, length(bin(weight)) - 1)) AS power")
        .filter("bit_get(weight, power) = 1")
        .selectExpr(
            "shiftleft(1L, power) AS weight",
            *(f"{finite_or_null(name)} AS {name}" for name in features),
        )
    )


def compute_weighted_statistics(frame: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return (feature, n, mean, std, min_value, max_value) over finite values, counting each row ``weight`` times."""
    moments_template = "struct(count({f}) AS n, avg({f}) AS mean, var_pop({f}) AS var, min({f}) AS lo, max({f}) AS hi)"
    bucket_stats = (
        _split_weights_by_power_of_two(frame, features)
        .groupBy("weight")
        .agg(
            *named_exprs(**{name: moments_template.format(f=name) for name in features})
        )
        .selectExpr(unpivot_features(features, n="weight * {f}.n", part="{f}"))
        .filter("n > 0")
    )
    feature_window = "OVER (PARTITION BY feature)"
    sum_of_squares = "sum(n * (part.var + pow(part.mean - overall, 2)))"
    merged = (
        bucket_stats.selectExpr(
            "*",
            f"sum(n * part.mean) {feature_window} / sum(n) {feature_window} AS overall",
        )
        .groupBy("feature")
        .agg(
            *named_exprs(
                n="sum(n)",
                mean="max(overall)",
                std=f"sqrt(try_divide(IF(min(part.lo) = max(part.hi), 0, {sum_of_squares}), sum(n) - 1))",
                min_value="min(part.lo)",
                max_value="max(part.hi)",
            )
        )
    )
    return (
        _build_feature_names_df(frame, features)
        .join(merged, "feature", "left")
        .fillna({"n": 0})
    )


def estimate_weighted_percentiles(
    frame: DataFrame, features: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return (feature, pct, n, estimate) from mergeable quantile sketches, counting each row ``weight`` times."""
    quantile_grid = ", ".join(
        f"{(point + 0.5) / _SKETCH_POINTS}D" for point in range(_SKETCH_POINTS)
    )
    sketch_expr = (
        f"approx_percentile(value, array({quantile_grid}), {_SKETCH_ACCURACY})"
    )
    cdf_points = (
        _split_weights_by_power_of_two(frame, features)
        .selectExpr("weight", unpivot_features(features, value="{f}"))
        .groupBy("feature", "weight")
        .agg(*named_exprs(mass="weight * count(value)", sketch=sketch_expr))
        .selectExpr("*", "sum(mass) OVER (PARTITION BY feature) AS n")
        .selectExpr(
            "feature",
            "n",
            f"mass / {_SKETCH_POINTS} AS mass",
            "explode(sketch) AS value",
        )
        .selectExpr(
            "*",
            "100 * sum(mass) OVER (PARTITION BY feature ORDER BY value) / n AS reached",
        )
    )
    estimates_expr = vector(
        f"coalesce(min(IF(reached >= {pct}, value, NULL)), max(value))"
        for pct in percentiles
    )
    merged = cdf_points.groupBy("feature", "n").agg(
        *named_exprs(estimates=estimates_expr)
    )
    return (
        _build_feature_names_df(frame, features)
        .join(merged, "feature", "left")
        .selectExpr(
            "*", f"posexplode(array({', '.join(map(str, percentiles))})) AS (slot, pct)"
        )
        .selectExpr(
            "feature", "pct", "coalesce(n, 0) AS n", "estimates[slot] AS estimate"
        )
    )


def compute_running_statistics(frame: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute statistics for each feature with a finite value in one aggregation. Supports batch and streaming."""
    moments_template = (
        "struct(count({f}) AS n, avg({f}) AS mean, stddev_samp({f}) AS std, "
        "min({f}) AS min_value, max({f}) AS max_value)"
    )
    return (
        frame.selectExpr(*(f"{finite_or_null(name)} AS {name}" for name in features))
        .selectExpr(
            *(f"{moments_template.format(f=name)} AS {name}" for name in features)
        )
        .selectExpr(unpivot_features(features, moments="{f}"))
        .select("feature", "moments.*")
        .filter("n > 0")
    )


def count_nulls(tracks: DataFrame, audio_features: DataFrame) -> DataFrame:
    """Count nulls per column, and rows without a vector, in the left join of the raw catalog datasets.

    Each dataset is pre-aggregated by id and the counts are multiplied, so the row-level join is never materialized.
    """
    track_counts = tracks.groupBy("id").agg(
        *named_exprs(m="count(*)", rated="count(popularity)")
    )
    non_null_exprs = {name: f"count({name})" for name in AUDIO_FEATURES}
    audio_counts = audio_features.filter("id IS NOT NULL").groupBy("id")
    audio_counts = audio_counts.agg(
        *named_exprs(
            n="count(*)",
            sound=f"count_if({all_finite(AUDIO_FEATURES)})",
            **non_null_exprs,
        )
    )
    count_exprs = {
        "row_count": "m * n",
        "id_null_count": "IF(id IS NULL, m, 0)",
        "popularity_null_count": "(m - rated) * n",
        **{f"{name}_null_count": f"m * (n - {name})" for name in AUDIO_FEATURES},
        "null_vector_count": "m * n - rated * sound",
    }
    counts_by_id = (
        track_counts.join(audio_counts, "id", "left").fillna({"n": 1}).fillna(0)
    )
    return counts_by_id.selectExpr(
        *(f"coalesce(sum({expr}), 0) AS {name}" for name, expr in count_exprs.items())
    )


def find_domain_violations(audio_features: DataFrame) -> DataFrame:
    """Return (id, feature, problem, row_count) for audio values that are missing, non-finite or out of range."""

    def build_violation_expr(name: str) -> str:
        in_range = f"{name} {VALID_RANGES[name]}" if name in VALID_RANGES else "true"
        return f"""CASE WHEN {name} IS NULL THEN 'missing'
                        WHEN NOT {is_finite(name)} THEN 'not_finite'
                        WHEN NOT ({in_range}) THEN 'out_of_range' END AS {name}"""

    return (
        audio_features.filter("id IS NOT NULL")
        .selectExpr("id", *map(build_violation_expr, AUDIO_FEATURES))
        .filter(f"coalesce({', '.join(AUDIO_FEATURES)}) IS NOT NULL")
        .selectExpr("id", unpivot_features(AUDIO_FEATURES, problem="{f}"))
        .filter("problem IS NOT NULL")
        .groupBy("id", "feature", "problem")
        .agg(*named_exprs(row_count="count(*)"))
    )


def find_outliers(
    catalog: DataFrame, features: Sequence[str], threshold: float
) -> DataFrame:
    """Return (id, feature, raw_value, z) for values more than ``threshold`` standard deviations from the mean."""
    scaler = Scaler.fit(catalog, features)
    scored = catalog.selectExpr(
        "*", *(f"{scaler.scaled(name, 'zscore')} AS {name}_z" for name in features)
    )
    unpivoted = scored.selectExpr(
        "id", unpivot_features(features, raw_value="double({f})", z="{f}_z")
    )
    return unpivoted.filter(F.abs("z") > threshold)


def compute_correlations(catalog: DataFrame, scaler: Scaler) -> DataFrame:
    """Compute the Pearson correlation of each feature pair as the mean product of their z-scores."""
    pairs = list(combinations(sorted(scaler.spreads), 2))
    has_variance = {name: stats.has_deviation for name, stats in scaler.spreads.items()}
    pair_literals = ", ".join(
        f"('{a}', '{b}', {idx}, {has_variance[a] and has_variance[b]})"
        for idx, (a, b) in enumerate(pairs)
    )
    correlation_expr = (
        "IF(defined, least(greatest(products[slot] / (n - 1), -1), 1), NULL)"
    )
    return (
        scaler.transform(catalog, "zscore")
        .selectExpr(
            "count(*) AS n",
            f"{vector(f'sum({a} * {b})' for a, b in pairs)} AS products",
        )
        .selectExpr(
            "*",
            f"inline(array({pair_literals})) AS (feature_a, feature_b, slot, defined)",
        )
        .selectExpr("feature_a", "feature_b", "n", f"{correlation_expr} AS correlation")
    )


def compute_histograms(
    catalog: DataFrame, scaler: Scaler, track_entries: DataFrame, num_bins: int
) -> DataFrame:
    """Count catalog tracks and library entries in equal-width bins over each feature's catalog range."""

    def build_bin_expr(name: str) -> str:
        if scaler.spreads[name].is_constant:
            return f"0 AS {name}"
        return f"int(least(floor({scaler.scaled(name, 'minmax')} * {num_bins}), {num_bins - 1})) AS {name}"

    return (
        catalog.selectExpr("id", *map(build_bin_expr, scaler.spreads))
        .join(track_entries, "id", "left")
        .selectExpr("entries", unpivot_features(scaler.spreads, bin="{f}"))
        .groupBy("feature", "bin")
        .agg(*named_exprs(tracks="count(*)", entries="coalesce(sum(entries), 0)"))
    )


def compute_drift(catalog: DataFrame, fresh: DataFrame) -> DataFrame:
    """Report, per feature, how many finite values in ``fresh`` differ from the catalog and by how much."""
    abs_diff_exprs = (
        f"abs({finite_or_null(f'fresh.{name}')} - stored.{name}) AS {name}"
        for name in FEATURES
    )
    summary_template = (
        "struct(count({f}) AS compared, count_if({f} > 0) AS changed, "
        "avg({f}) AS mean_abs_change, max({f}) AS max_abs_change) AS {f}"
    )
    return (
        catalog.alias("stored")
        .join(fresh.alias("fresh"), "id")
        .selectExpr(*abs_diff_exprs)
        .selectExpr(*(summary_template.format(f=name) for name in FEATURES))
        .selectExpr(unpivot_features(FEATURES, summary="{f}"))
        .select("feature", "summary.*")
    )


def compute_taste_profiles(
    library_tracks: DataFrame, catalog: DataFrame, scaler: Scaler
) -> DataFrame:
    """Compute the mean, minimum and maximum z-score of each feature over each listener's entries."""
    summary_exprs = {
        f: f"array(sum(weight * {f}) / sum(weight), min({f}), max({f}))"
        for f in scaler.spreads
    }
    unpivot_expr = unpivot_features(
        scaler.spreads,
        entries="entries",
        mean_z="{f}[0]",
        min_z="{f}[1]",
        max_z="{f}[2]",
    )
    return (
        library_tracks.join(scaler.transform(catalog, "zscore"), "id")
        .groupBy("user_id")
        .agg(*named_exprs(entries="sum(weight)", **summary_exprs))
        .selectExpr("user_id", unpivot_expr)
    )
