"""Jobs that score the catalog with the subscribers' saved models and evaluate the results."""

from pyspark.sql import DataFrame, SparkSession

from earmark.functions.features import vector
from earmark.operators import evaluation
from earmark.operators.catalog_sweep import candidate_profiles
from earmark.operators.nearest import assign_nearest_centroid
from earmark.operators.picks import closest_unheard, with_playlist_position
from earmark.operators.track_index import APPROXIMATE_REACH, find_similar_tracks
from earmark.plans.datasets import Datasets
from earmark.schemas import FEATURES, TASTE_FEATURES
from earmark.session import run_concurrently
from earmark.sources.inputs import Source
from earmark.sources.scratch import checkpoint

PICKS_PER_CLUSTER = 2


def get_saved_model_picks(
    datasets: Datasets, count: int = PICKS_PER_CLUSTER, **options
) -> DataFrame:
    """Return the nearest unheard catalog tracks for each saved centroid."""
    return closest_unheard(
        datasets.centroids,
        datasets.known,
        datasets.vectors,
        len(TASTE_FEATURES),
        count,
        **options,
    )


def top_picks_per_cluster(
    spark: SparkSession, source: Source, n: int = PICKS_PER_CLUSTER
) -> DataFrame:
    """Select the ``n`` unheard tracks nearest to each saved centroid, or fewer if it lacks candidates.

    A track is a candidate only for the listener's centroid nearest to it. Returns one row per pick,
    with its rank in the cluster, playlist position (``pos``) and distance.
    """
    return with_playlist_position(get_saved_model_picks(Datasets(spark, source), n))


def top_picks_approx(
    spark: SparkSession,
    source: Source,
    n: int = PICKS_PER_CLUSTER,
    reach: float = APPROXIMATE_REACH,
) -> DataFrame:
    """Find the approximate nearest unheard tracks for each saved centroid.

    Only the nearest cells of the track index are searched. Every row is a valid candidate with an
    exact distance, but a closer track may occasionally be missed.
    """
    return get_saved_model_picks(Datasets(spark, source), n, reach=reach)


def cluster_ranking(
    spark: SparkSession, source: Source, cluster: int = 0, n: int = 20
) -> DataFrame:
    """Return each subscriber's ``n`` nearest unheard tracks in the given cluster."""
    return get_saved_model_picks(Datasets(spark, source), n, cluster=cluster).drop(
        "cluster"
    )


def similar_tracks_approx(
    spark: SparkSession, source: Source, n: int = 5, reach: float = APPROXIMATE_REACH
) -> DataFrame:
    """Find the ``n`` approximate nearest neighbours of each catalog track, excluding the track itself.

    Returns one row per track and neighbour, with its rank and exact distance. The default ``reach``
    gives about 97% recall; a ``reach`` of 1 makes the search exact.
    """
    return find_similar_tracks(
        Datasets(spark, source).vectors, len(TASTE_FEATURES), n, reach
    )


def assign_library_tracks(spark: SparkSession, source: Source) -> DataFrame:
    """Label each subscriber's tracks with their nearest saved centroid and the distance to it."""
    datasets = Datasets(spark, source)
    return assign_nearest_centroid(datasets.known, datasets.centroids).select(
        "user_id", "id", "cluster", "distance"
    )


def cluster_members(spark: SparkSession, source: Source, cluster: int = 0) -> DataFrame:
    """Return each subscriber's library tracks in the given cluster, with entry counts and features."""
    datasets = Datasets(spark, source)
    members = assign_nearest_centroid(datasets.known, datasets.centroids).filter(
        f"cluster = {int(cluster)}"
    )
    return members.join(datasets.catalog, "id").selectExpr(
        "user_id", "id", "weight", "distance", *FEATURES
    )


def cluster_centers(spark: SparkSession, source: Source) -> DataFrame:
    """Return each saved centroid's features as z-scores and in their original units (BPM, dB, etc.)."""
    datasets = Datasets(spark, source)
    centroids = evaluation.centroids_in_units(
        datasets.centroids, datasets.scaler, TASTE_FEATURES
    )
    return centroids.selectExpr("*", "'euclidean' AS distance_measure")


def centroid_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Join each pick to its cluster's centroid and compute the per-feature offsets."""
    datasets = Datasets(spark, source)
    return evaluation.offsets_from_centroid(
        get_saved_model_picks(datasets),
        datasets.centroids,
        datasets.vectors,
        TASTE_FEATURES,
    )


def cluster_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Assign all unheard tracks to each subscriber's clusters, and report cluster sizes and feature means.

    Returns one row per saved centroid. The means are unscaled, and null for a cluster without candidates.
    """
    datasets = Datasets(spark, source)
    holdings = datasets.subscribed_holdings().drop("weight")
    tracks = datasets.catalog.selectExpr(
        "id",
        f"{datasets.scaler.vector(TASTE_FEATURES)} AS vector",
        "1L AS weight",
        f"{vector(FEATURES)} AS values",
    )
    matched_holdings = checkpoint(holdings.join(tracks, "id", "left_semi"))
    profiles = candidate_profiles(
        datasets.centroids, matched_holdings, tracks, len(FEATURES)
    )
    mean_exprs = (
        f"means[{index}] AS mean_{name}" for index, name in enumerate(FEATURES)
    )
    return profiles.selectExpr("user_id", "cluster", "candidates", *mean_exprs)


def cluster_silhouette(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each saved model's silhouette score (-1 to 1) over the listener's tracks.

    Returns one row per listener whose tracks fall into at least two clusters.
    """
    datasets = Datasets(spark, source)
    return evaluation.silhouettes(
        assign_nearest_centroid(datasets.known, datasets.centroids)
    )


def model_staleness(spark: SparkSession, source: Source) -> DataFrame:
    """Measure taste drift by comparing the mean distance to the model of old and new entries.

    An entry is new if it was added on a later day than the model was fitted; undated entries count as old.
    """
    datasets = Datasets(spark, source)
    entries, track_vectors = run_concurrently(
        spark, lambda: datasets.subscribed.dated_entries(), lambda: datasets.vectors
    )
    return evaluation.staleness(entries, datasets.centroids, track_vectors)


def recommend_backtest(spark: SparkSession, source: Source) -> DataFrame:
    """Backtest each saved model by ranking the tracks that the listener added after it was fitted.

    Returns one row per added track, with its distance to the model and its rank among all tracks that
    were not in the library before the fit.
    """
    datasets = Datasets(spark, source)
    entries, track_vectors = run_concurrently(
        spark, lambda: datasets.subscribed.dated_entries(), lambda: datasets.vectors
    )
    return evaluation.backtest(entries, datasets.centroids, track_vectors)


def pick_explanations(spark: SparkSession, source: Source) -> DataFrame:
    """Explain each pick with the most similar track in the listener's library.

    Returns one row per pick, with that track and the distance between the two. Both are null if none
    of the listener's tracks are in the catalog.
    """
    datasets = Datasets(spark, source)
    return evaluation.explanations(
        get_saved_model_picks(datasets), datasets.known, datasets.vectors
    )


def pick_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the catalog coverage and popularity bias of the picks.

    Returns one row per ten-point popularity bucket, with its track count, distinct tracks picked,
    total picks and maximum picks for a single track.
    """
    datasets = Datasets(spark, source)
    return evaluation.exposure(get_saved_model_picks(datasets), datasets.catalog)
