"""Streaming jobs that incrementally update statistics, library sizes, models and picks."""

from pyspark.sql import DataFrame, SparkSession

from earmark.functions.features import vector_sum
from earmark.functions.sql import named_exprs
from earmark.operators import catalog, profiling
from earmark.operators.libraries import TARGET_CLUSTERS_SQL, Libraries
from earmark.operators.nearest import assign_nearest_centroid
from earmark.operators.picks import CLUSTER_KEY, closest_unheard
from earmark.operators.skew import GroupSizes, prepare_skew_join_lookup, salted_join
from earmark.operators.track_index import select_top_matches
from earmark.plans.datasets import Datasets
from earmark.plans.scoring import PICKS_PER_CLUSTER
from earmark.schemas import AUDIO_FEATURES, TASTE_FEATURES
from earmark.session import run_concurrently
from earmark.sources.inputs import Source, read_stream
from earmark.sources.scratch import checkpoint
from earmark.sources.tables import BatchId, TableStore, upsert_by_keys
from earmark.streaming.runner import process_available_batches

# Limit join fan-out: track ids with more vectors than this are not joined to listeners once per vector.
_FEW_VECTORS = 4


def _read_deduplicated_items(
    spark: SparkSession, source: Source, files_per_batch: int | None
) -> DataFrame:
    return read_stream(spark, source, "saved_items", files_per_batch).dropDuplicates(
        ["playlist_id", "item_pos"]
    )


def stream_feature_moments(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain audio feature scaling statistics in ``feature_moments`` without rereading old files."""
    features = read_stream(spark, source, "catalog_features", files_per_batch).filter(
        "id IS NOT NULL"
    )
    statistics = profiling.compute_running_statistics(features, AUDIO_FEATURES)
    store = TableStore(spark, output)
    moments_table = store.table(
        "feature_moments", merge=upsert_by_keys("feature"), schema=statistics.schema
    )
    process_available_batches(
        statistics, store, "feature_moments", moments_table.add_batch, "complete"
    )
    return moments_table.read()


def stream_library_sizes(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each listener's entry count, cluster count and latest addition time in ``library_sizes``.

    New items are pre-aggregated by playlist before the join to playlist followers.
    """

    def aggregate_sizes(deltas: DataFrame) -> DataFrame:
        sizes = deltas.groupBy("user_id").agg(
            *named_exprs(entries="sum(entries)", last_added_at="max(last_added_at)")
        )
        return sizes.selectExpr(
            "user_id", "entries", f"{TARGET_CLUSTERS_SQL} AS k", "last_added_at"
        )

    store = TableStore(spark, output)
    user_playlists = Datasets(spark, source).saved.places
    schema = "user_id string, entries bigint, k bigint, last_added_at timestamp_ntz"
    sizes_table = store.table("library_sizes", merge=aggregate_sizes, schema=schema)

    def update_sizes(items: DataFrame, batch_id: BatchId) -> None:
        deltas = items.groupBy("playlist_id").agg(
            *named_exprs(entries="count(*)", last_added_at="max(added_at)")
        )
        sizes_table.add_batch(
            aggregate_sizes(salted_join(user_playlists, deltas, ["playlist_id"])),
            batch_id,
        )

    process_available_batches(
        _read_deduplicated_items(spark, source, files_per_batch),
        store,
        "library_sizes",
        update_sizes,
    )
    return sizes_table.read()


def _heard(library_tracks: DataFrame, tracks: DataFrame) -> DataFrame:
    """Join library tracks to their vectors in ``tracks``. Ids with too many vectors get a single null ``vector``."""
    skewed_ids = GroupSizes.measure(tracks, ["id"], _FEW_VECTORS).oversized
    if skewed_ids is None:
        return library_tracks.join(tracks, "id")
    with_vectors = library_tracks.join(tracks.join(skewed_ids, "id", "left_anti"), "id")
    return with_vectors.unionByName(
        library_tracks.join(skewed_ids, "id", "left_semi"), allowMissingColumns=True
    )


def stream_top_picks(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
    n: int = PICKS_PER_CLUSTER,
) -> DataFrame:
    """Maintain the top ``n`` picks per saved centroid in ``current_picks``, scoring only newly analysed tracks."""

    def select_top_picks(picks: DataFrame) -> DataFrame:
        return select_top_matches(picks, CLUSTER_KEY, n).select(
            *CLUSTER_KEY, "rank", "id", "distance"
        )

    store = TableStore(spark, output)
    datasets = Datasets(spark, source)
    scaler, library_tracks, popularity = run_concurrently(
        spark,
        lambda: datasets.pinned_scaler(
            store, "current_picks_scaling", keep_catalog=False
        ),
        lambda: checkpoint(datasets.subscribed.holdings()),
        lambda: prepare_skew_join_lookup(
            catalog.lowest_popularity(datasets.table("catalog_tracks"))
        ),
    )
    schema = "user_id string, cluster int, rank int, id string, distance double"
    picks_table = store.table("current_picks", merge=select_top_picks, schema=schema)

    def score_batch(batch: DataFrame, batch_id: BatchId) -> None:
        with_popularity = batch.drop("mode").distinct().join(popularity, "id")
        tracks = checkpoint(
            with_popularity.selectExpr(
                "id", f"{scaler.vector(TASTE_FEATURES)} AS vector"
            )
        )
        heard_tracks = checkpoint(_heard(library_tracks, tracks))
        picks_table.add_batch(
            closest_unheard(
                datasets.centroids, heard_tracks, tracks, len(TASTE_FEATURES), n
            ),
            batch_id,
        )

    valid_features = catalog.filter_valid_audio(
        read_stream(spark, source, "catalog_features", files_per_batch)
    )
    process_available_batches(valid_features, store, "current_picks", score_batch)
    return picks_table.read()


def stream_kmeans_update(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the saved models with new playlist entries in ``current_centroids``, without refitting.

    Each entry is assigned to the centroid that is nearest when it arrives. A centroid is the mean
    of its initial position (with weight 1) and all entries assigned to it.
    """
    store = TableStore(spark, output)
    datasets = Datasets(spark, source)
    schema = "user_id string, cluster int, centroid array<double>, absorbed bigint"
    centroids_table = store.table(
        "current_centroids", merge=upsert_by_keys(*CLUSTER_KEY), schema=schema
    )
    scaler, user_playlists = run_concurrently(
        spark,
        lambda: datasets.pinned_scaler(store, "current_centroids_scaling"),
        lambda: datasets.subscribed.places,
    )
    tracks = datasets.catalog.selectExpr(
        "id", f"{scaler.vector(TASTE_FEATURES)} AS vector"
    )

    def get_current_centroids(listeners: DataFrame | None = None) -> DataFrame:
        stored, initial = centroids_table.read(), datasets.centroids
        if listeners is not None:
            stored, initial = (
                df.join(listeners, "user_id", "left_semi") for df in (stored, initial)
            )
        missing = initial.join(stored, CLUSTER_KEY, "left_anti").selectExpr(
            *CLUSTER_KEY, "centroid", "0L AS absorbed"
        )
        return stored.selectExpr("*", "true AS is_stored").union(
            missing.selectExpr("*", "false")
        )

    def update_centroids(items: DataFrame, batch_id: BatchId) -> None:
        entries = checkpoint(
            Libraries(user_playlists, items).holdings().join(tracks, "id")
        )
        # The first batch seeds the table with all saved models; later batches update only listeners in the batch.
        centroids = checkpoint(
            get_current_centroids(
                entries.select("user_id").distinct() if batch_id.number else None
            )
        )
        agg_exprs = named_exprs(
            gained="sum(weight)",
            sums=vector_sum("vector", len(TASTE_FEATURES), "weight"),
        )
        deltas = (
            assign_nearest_centroid(entries, centroids)
            .groupBy(*CLUSTER_KEY)
            .agg(*agg_exprs)
        )
        mean_expr = "zip_with(centroid, sums, (c, s) -> (c * (absorbed + 1) + s) / (absorbed + 1 + gained))"
        changed = centroids.join(deltas, CLUSTER_KEY, "left").filter(
            "gained > 0 OR NOT is_stored"
        )
        update_exprs = (
            f"coalesce({mean_expr}, centroid) AS centroid",
            "absorbed + coalesce(gained, 0) AS absorbed",
        )
        centroids_table.add_batch(
            changed.selectExpr(*CLUSTER_KEY, *update_exprs), batch_id
        )

    process_available_batches(
        _read_deduplicated_items(spark, source, files_per_batch),
        store,
        "current_centroids",
        update_centroids,
    )
    centroids = get_current_centroids().drop("is_stored")
    totals = prepare_skew_join_lookup(
        centroids.groupBy("user_id").agg(*named_exprs(total_absorbed="sum(absorbed)"))
    )
    return centroids.join(totals, "user_id")
