"""Jobs that build the catalog and a run's track pool, and split them by listener library membership."""

from pyspark.sql import DataFrame, SparkSession

from earmark.functions.features import vector
from earmark.operators import catalog, libraries
from earmark.plans.datasets import Datasets
from earmark.schemas import FEATURES, TASTE_FEATURES
from earmark.session import run_concurrently
from earmark.sources.inputs import Source
from earmark.sources.tables import TableStore


def scan_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the raw catalog's row counts, id counts and join coverage. Fails if a file is missing a column."""
    return catalog.profile_raw_datasets(*Datasets(spark, source).raw_catalog)


def catalog_inner(spark: SparkSession, source: Source) -> DataFrame:
    """Inner join raw catalog tracks to their audio features, keeping duplicates and invalid values.

    An id with m and n rows in the two datasets produces m * n rows. Fails if a file is missing a declared
    column.
    """
    return catalog.join_raw(*Datasets(spark, source).raw_catalog)


def catalog_left(spark: SparkSession, source: Source) -> DataFrame:
    """Left join raw catalog tracks to their audio features.

    ``has_features`` distinguishes an unmatched track from one whose matched features are all null.
    """
    return catalog.join_raw(*Datasets(spark, source).raw_catalog, "left")


def catalog_compact(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write one clean row per track to ``catalog``, and rejected raw rows to ``catalog_quarantine``.

    Deduplication keeps each track's complete row with the lowest feature tuple. ``versions`` records
    the number of candidates.
    """
    store = TableStore(spark, output)
    raw_dfs = Datasets(spark, source).raw_catalog
    clean_df = store.save("catalog", catalog.clean_with_versions(*raw_dfs))
    store.save("catalog_quarantine", catalog.rejected_rows(*raw_dfs, clean_df))
    return clean_df


def pool_append(spark: SparkSession, source: Source) -> DataFrame:
    """Append newly fetched library tracks to the raw catalog without replacing existing rows.

    The ``source`` column records each row's origin. Duplicates, null ids and invalid values are kept.
    """
    datasets = Datasets(spark, source)
    catalog_df, fetched_df = run_concurrently(
        spark,
        lambda: catalog.join_raw(*datasets.raw_catalog, "left"),
        lambda: datasets.fresh,
    )
    return catalog.append(catalog_df, fetched_df)


def pool_upsert(spark: SparkSession, source: Source) -> DataFrame:
    """Build a run's track pool by upserting complete fetched library tracks into the clean catalog.

    Returns one row per track with the ``source`` of its values and an ``in_catalog`` flag that marks it
    as eligible for recommendation.
    """
    datasets = Datasets(spark, source)
    return catalog.upsert(catalog.clean(*datasets.raw_catalog), datasets.fresh)


def known_tracks(spark: SparkSession, source: Source) -> DataFrame:
    """Build each listener's training set from the catalog tracks in their saved library, weighted by entry count.

    Returns one row per listener and track, with unscaled features.
    """
    datasets = Datasets(spark, source)
    library_tracks, tracks = run_concurrently(
        spark, datasets.saved.holdings, lambda: datasets.catalog
    )
    return library_tracks.join(tracks, "id").selectExpr(
        "user_id", "id", "weight", *FEATURES
    )


def unheard_tracks(spark: SparkSession, source: Source) -> DataFrame:
    """Return catalog tracks that are not in any saved library and are therefore candidates for all listeners."""
    datasets = Datasets(spark, source)
    tracks = catalog.clean(*datasets.raw_catalog).select("id", "popularity")
    return tracks.join(datasets.saved.track_ids(), "id", "left_anti")


def adaptive_k(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each listener's cluster count: one per ten library entries, capped at their distinct vector count.

    All entries are counted, including null ids and duplicates. k is 0 for a listener with no tracks in the
    catalog.
    """
    datasets = Datasets(spark, source)
    library_tracks, tracks = run_concurrently(
        spark,
        lambda: datasets.saved.holdings(keep_null_ids=True),
        lambda: datasets.catalog,
    )
    return libraries.cluster_counts(
        library_tracks, tracks.selectExpr("id", f"{vector(TASTE_FEATURES)} AS vector")
    )


def library_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report how much of each listener's library is usable for training and how many candidate tracks remain.

    Entries are broken down into null entries, ids in the catalog, ids not in the catalog, and duplicates.
    """
    datasets = Datasets(spark, source)
    library_tracks, tracks = run_concurrently(
        spark,
        lambda: datasets.saved.holdings(keep_null_ids=True),
        lambda: datasets.catalog,
    )
    return libraries.coverage(datasets.listeners, library_tracks, tracks)


def track_reach_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Return each saved track's exact entry count and approximate distinct listener count.

    The estimate has a standard error of about 1.2% and avoids materialising a row per listener and track.
    """
    return Datasets(spark, source).saved.track_reach()


def frequent_tracks_approx(
    spark: SparkSession, source: Source, share: float = 0.001
) -> DataFrame:
    """Return tracks that make up at least ``share`` of all playlist items and therefore skew weights and lookups.

    Counts are aggregated map-side, so a sketch would save little and ``estimate`` is exact.
    """
    return libraries.frequent_tracks(Datasets(spark, source).saved.items, share)
