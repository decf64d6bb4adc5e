"""Jobs for feature profiling, scaling and vector assembly."""

from pyspark.sql import DataFrame, SparkSession

from earmark.functions.features import finite_vector_or_null
from earmark.operators import catalog, lookups, profiling
from earmark.operators.responses import LOOKUP_KINDS
from earmark.operators.scaling import Scaler, scale_unit_std_per_group
from earmark.plans.datasets import Datasets
from earmark.schemas import AUDIO_FEATURES, FEATURES, TASTE_FEATURES
from earmark.session import run_concurrently
from earmark.sources.inputs import Source

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def feature_statistics(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each feature's count, mean, sample standard deviation and range in the raw joined catalog.

    Only finite values are included. Duplicate and incomplete rows are weighted by their join
    multiplicity, without materializing the join.
    """
    tracks, audio = catalog.join_weights(*Datasets(spark, source).raw_catalog)
    popularity_stats = profiling.compute_weighted_statistics(tracks, ["popularity"])
    return popularity_stats.union(
        profiling.compute_weighted_statistics(audio, AUDIO_FEATURES)
    )


def feature_quantiles_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each feature's percentiles in the raw joined catalog, with at most 0.05% rank error.

    Unlike the standard deviation, percentiles are robust to outliers. Each estimate is a value present
    in the data.
    """
    tracks, audio = catalog.join_weights(*Datasets(spark, source).raw_catalog)
    popularity_percentiles = profiling.estimate_weighted_percentiles(
        tracks, ["popularity"], PERCENTILES
    )
    return popularity_percentiles.union(
        profiling.estimate_weighted_percentiles(audio, AUDIO_FEATURES, PERCENTILES)
    )


def null_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count nulls per column in the left-joined raw catalog.

    Returns a single row, which also counts the rows that cannot be assembled into a vector.
    """
    return profiling.count_nulls(*Datasets(spark, source).raw_catalog)


def feature_domain_check(spark: SparkSession, source: Source) -> DataFrame:
    """Find audio features that are missing, non-finite or outside the ranges that scaling assumes.

    Returns one row per track, feature and violation, with the number of raw rows affected.
    """
    return profiling.find_domain_violations(
        Datasets(spark, source).table("catalog_features")
    )


def feature_outliers(
    spark: SparkSession, source: Source, threshold: float = 3.0
) -> DataFrame:
    """Find key and tempo values more than ``threshold`` standard deviations from the mean.

    Such outliers can distort distances.
    """
    return profiling.find_outliers(
        Datasets(spark, source).catalog, ["key", "tempo"], threshold
    )


def feature_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the Pearson correlation of each feature pair in the catalog, or null if either is constant.

    Correlated features are effectively double-counted in distances.
    """
    datasets = Datasets(spark, source)
    return profiling.compute_correlations(datasets.catalog, datasets.scaler)


def feature_histograms(
    spark: SparkSession, source: Source, bins: int = 20
) -> DataFrame:
    """Compare each feature's distribution in the catalog with its distribution in the saved libraries.

    Bins span the catalog's range. Returns one row per feature and non-empty bin, with its track and
    library entry counts.
    """
    datasets = Datasets(spark, source)
    entries, scaler = run_concurrently(
        spark, datasets.saved.track_entries, lambda: datasets.scaler
    )
    return profiling.compute_histograms(datasets.catalog, scaler, entries, bins)


def source_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Measure feature drift between the catalog and the latest lookups.

    Returns one row per feature, with the number of tracks compared and changed, and the mean and
    maximum absolute change.
    """
    datasets = Datasets(spark, source)
    return profiling.compute_drift(
        catalog.clean(*datasets.raw_catalog),
        lookups.latest_tracks(datasets.parse(*LOOKUP_KINDS)),
    )


def listener_taste_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each saved library against the catalog using per-feature z-scores.

    Returns one row per listener and feature, with the mean, minimum and maximum z-score over the
    listener's entries that match a catalog track.
    """
    datasets = Datasets(spark, source)
    holdings, scaler = run_concurrently(
        spark, datasets.saved.holdings, lambda: datasets.scaler
    )
    return profiling.compute_taste_profiles(holdings, datasets.catalog, scaler)


def feature_vectors(spark: SparkSession, source: Source) -> DataFrame:
    """Assemble unscaled vectors, with and without ``mode``, for each raw catalog row.

    A vector is null if any of its values is not finite.
    """
    return catalog.join_raw(*Datasets(spark, source).raw_catalog, "left").selectExpr(
        "id",
        f"{finite_vector_or_null(FEATURES)} AS features_13",
        f"{finite_vector_or_null(TASTE_FEATURES)} AS features_12",
    )


def scale_zscore(spark: SparkSession, source: Source) -> DataFrame:
    """Standardize each feature in the raw joined catalog to z-scores. Non-finite values become null."""
    scaler, joined_catalog = run_concurrently(
        spark,
        lambda: Scaler.from_statistics(feature_statistics(spark, source)),
        lambda: catalog.join_raw(*Datasets(spark, source).raw_catalog),
    )
    return scaler.transform(joined_catalog, "zscore")


def scale_unit_std(spark: SparkSession, source: Source) -> DataFrame:
    """Scale each catalog feature to unit standard deviation without centring, preserving signs and zeros."""
    datasets = Datasets(spark, source)
    return datasets.scaler.transform(datasets.catalog, "unit_std")


def scale_minmax(spark: SparkSession, source: Source) -> DataFrame:
    """Min-max scale each catalog feature, plus absolute loudness, to [0, 1].

    Outliers are not clipped, and a constant feature becomes 0.5.
    """
    tracks = Datasets(spark, source).catalog.selectExpr(
        "*", "abs(loudness) AS abs_loudness"
    )
    return Scaler.fit(tracks, [*FEATURES, "abs_loudness"]).transform(tracks, "minmax")


def scale_per_source(spark: SparkSession, source: Source) -> DataFrame:
    """Scale the catalog and each listener's distinct catalog tracks independently to unit standard deviation.

    The ``source`` column is 'catalog' or 'library:<user_id>'. A feature that is constant within a
    source becomes 0 for that source.
    """
    datasets = Datasets(spark, source)
    holdings, scaler = run_concurrently(
        spark, datasets.saved.holdings, lambda: datasets.scaler
    )
    library_tracks = holdings.join(datasets.catalog, "id").selectExpr(
        "concat('library:', user_id) AS source", "id", *FEATURES
    )
    scaled_catalog = scaler.transform(datasets.catalog, "unit_std").selectExpr(
        "'catalog' AS source", "*"
    )
    return scaled_catalog.unionByName(
        scale_unit_std_per_group(library_tracks, "source", FEATURES)
    )
