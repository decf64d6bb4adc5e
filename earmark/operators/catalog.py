"""Join and clean the two raw catalog datasets, and upsert freshly fetched tracks.

Both datasets may contain duplicate ids. Only ``join_raw`` fans these out, by design;
everything else aggregates each dataset separately before joining.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from earmark.functions.features import all_finite
from earmark.functions.sql import named_exprs
from earmark.operators.skew import salted_join
from earmark.schemas import AUDIO_FEATURES, FEATURES
from earmark.sources.scratch import checkpoint

_AUDIO_STRUCT = f"struct({', '.join(AUDIO_FEATURES)})"
_FEATURES_STRUCT = f"struct({', '.join(FEATURES)})"


def complete(tracks: DataFrame) -> DataFrame:
    """Return the rows whose 13 features are all finite."""
    return tracks.filter(all_finite(FEATURES))


def filter_incomplete_tracks(tracks: DataFrame) -> DataFrame:
    """Return the rows with null or non-finite features, listing those features in ``unusable_features``."""
    invalid_names_sql = ", ".join(
        f"IF({all_finite([name])}, NULL, '{name}')" for name in FEATURES
    )
    incomplete = tracks.filter(f"NOT {all_finite(FEATURES)}")
    return incomplete.selectExpr(
        "*", f"array_compact(array({invalid_names_sql})) AS unusable_features"
    )


def join_raw(tracks: DataFrame, features: DataFrame, how: str = "inner") -> DataFrame:
    """Join the raw datasets on id without cleaning or deduplicating. A left join adds ``has_features``."""
    if how == "inner":
        return salted_join(tracks, features, ["id"]).selectExpr("id", *FEATURES)
    joined = salted_join(
        tracks, features.selectExpr("*", "true AS matched"), ["id"], how
    )
    return joined.selectExpr("id", *FEATURES, "matched IS NOT NULL AS has_features")


def filter_valid_audio(features: DataFrame) -> DataFrame:
    """Return audio-feature rows with an id and twelve finite values. Supports batch and streaming input."""
    return features.filter(f"id IS NOT NULL AND {all_finite(AUDIO_FEATURES)}")


def lowest_popularity(tracks: DataFrame) -> DataFrame:
    return tracks.dropna().groupBy("id").agg(*named_exprs(popularity="min(popularity)"))


def clean(tracks: DataFrame, features: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the lexicographically smallest tuple of 13 finite features.

    Popularity is the first field, so joining each dataset's minimum row gives the overall minimum.
    """
    audio = (
        filter_valid_audio(features)
        .groupBy("id")
        .agg(*named_exprs(audio=f"min({_AUDIO_STRUCT})"))
    )
    return (
        lowest_popularity(tracks)
        .join(audio, "id")
        .select("id", "popularity", "audio.*")
    )


def clean_with_versions(tracks: DataFrame, features: DataFrame) -> DataFrame:
    """Deduplicate like ``clean`` and add ``versions``, the number of distinct complete tuples per id."""
    popularity = (
        tracks.dropna()
        .distinct()
        .groupBy("id")
        .agg(*named_exprs(low="min(popularity)", m="count(*)"))
    )
    audio = (
        filter_valid_audio(features)
        .distinct()
        .groupBy("id")
        .agg(*named_exprs(audio=f"min({_AUDIO_STRUCT})", n="count(*)"))
    )
    return popularity.join(audio, "id").selectExpr(
        "id", "low AS popularity", "audio.*", "m * n AS versions"
    )


def complete_versions(tracks: DataFrame, features: DataFrame) -> DataFrame:
    """Return the distinct complete rows of the raw join, with their occurrence count as ``weight``."""
    popularity = (
        tracks.dropna().groupBy("id", "popularity").agg(*named_exprs(m="count(*)"))
    )
    audio = (
        filter_valid_audio(features)
        .groupBy("id", *named_exprs(audio=_AUDIO_STRUCT))
        .agg(*named_exprs(n="count(*)"))
    )
    joined = salted_join(checkpoint(popularity), checkpoint(audio), ["id"])
    return joined.selectExpr("id", "popularity", "audio.*", "m * n AS weight")


def _rows_per_id(tracks: DataFrame, features: DataFrame) -> DataFrame:
    """Return (id, m, n): the row count per id, including null, in ``tracks`` (m) and ``features`` (n)."""
    occurrences = tracks.selectExpr("id", "true AS is_track").union(
        features.selectExpr("id", "false")
    )
    return occurrences.groupBy("id").agg(
        *named_exprs(m="count_if(is_track)", n="count_if(NOT is_track)")
    )


def join_weights(tracks: DataFrame, features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return both datasets with ``weight``, the number of rows each row produces in the raw inner join."""
    non_one_to_one = checkpoint(
        _rows_per_id(tracks, features).filter("m != 1 OR n != 1")
    )

    def add_weight(df: DataFrame, match_count_col: str) -> DataFrame:
        with_counts = df.filter("id IS NOT NULL").join(non_one_to_one, "id", "left")
        return with_counts.selectExpr(
            *df.columns, f"coalesce({match_count_col}, 1) AS weight"
        )

    return add_weight(tracks, "n"), add_weight(features, "m")


def rejected_rows(
    tracks: DataFrame, features: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return raw rows that cannot contribute to the clean ``catalog``, with their ``dataset`` and a ``reason``.

    'no_partner' marks a valid row whose id has no valid match in the other dataset.
    """
    flagged_tracks = tracks.selectExpr(
        "'catalog_tracks' AS dataset", "*", "popularity IS NOT NULL AS sound"
    )
    flagged_audio = features.selectExpr(
        "'catalog_features' AS dataset", "*", f"{all_finite(AUDIO_FEATURES)} AS sound"
    )
    combined = flagged_tracks.unionByName(flagged_audio, allowMissingColumns=True)
    invalid = combined.filter("id IS NULL OR NOT sound")
    unmatched = combined.filter("id IS NOT NULL AND sound").join(
        catalog, "id", "left_anti"
    )
    reason = "CASE WHEN id IS NULL THEN 'no_id' WHEN sound THEN 'no_partner' ELSE 'not_finite' END"
    return (
        invalid.unionByName(unmatched).withColumn("reason", expr(reason)).drop("sound")
    )


def dropped_tracks(
    tracks: DataFrame, catalog: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return (source, id, unusable_features) for raw ``tracks`` missing from ``catalog`` and incomplete ``updates``.

    Only ids are read from the raw catalog, so its rows have null ``unusable_features``; see ``rejected_rows``.
    """
    missing = tracks.select("id").dropna().distinct().join(catalog, "id", "left_anti")
    incomplete = filter_incomplete_tracks(updates).selectExpr(
        "'fresh' AS source", "id", "unusable_features"
    )
    return incomplete.unionByName(
        missing.selectExpr("'catalog' AS source", "id"), allowMissingColumns=True
    )


def profile_raw_datasets(tracks: DataFrame, features: DataFrame) -> DataFrame:
    """Count the rows and the null, distinct, duplicate and unmatched ids in each raw dataset."""
    stats_template = (
        "struct('{dataset}' AS dataset, coalesce(sum({own}), 0) AS row_count, "
        "coalesce(sum(IF(id IS NULL, {own}, 0)), 0) AS null_ids, count(IF({own} > 0, id, NULL)) AS ids, "
        "count(IF({own} > 1, id, NULL)) AS repeated_ids, count(IF({other} = 0, id, NULL)) AS unmatched_ids)"
    )
    track_stats = stats_template.format(dataset="catalog_tracks", own="m", other="n")
    feature_stats = stats_template.format(
        dataset="catalog_features", own="n", other="m"
    )
    summaries = _rows_per_id(tracks, features).selectExpr(
        f"array({track_stats}, {feature_stats}) AS datasets"
    )
    return summaries.selectExpr("inline(datasets)")


def append(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Union both inputs by column name, tagging each row with its ``source``."""
    existing = catalog.selectExpr("'catalog' AS source", "id", *FEATURES)
    return existing.unionByName(
        updates.selectExpr("'fresh' AS source", "id", *FEATURES)
    )


def _join_updates(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    existing = catalog.selectExpr("id", f"{_FEATURES_STRUCT} AS old")
    incoming = complete(updates).selectExpr("id", f"{_FEATURES_STRUCT} AS new")
    return existing.join(incoming, "id", "full").selectExpr(
        "*", "coalesce(new, old) AS winner"
    )


def upsert(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert complete ``updates`` into the catalog to build the track pool. Adds ``source`` and ``in_catalog``."""
    return _join_updates(catalog, updates).selectExpr(
        "id",
        "IF(new IS NULL, 'catalog', 'fresh') AS source",
        "old IS NOT NULL AS in_catalog",
        "winner.*",
    )


def upsert_with_actions(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge like ``upsert``, but report each row's ``action``: inserted, updated or unchanged."""
    action = "CASE WHEN old IS NULL THEN 'inserted' WHEN winner = old THEN 'unchanged' ELSE 'updated' END"
    return _join_updates(catalog, updates).selectExpr(
        "id", "winner.*", f"{action} AS action"
    )
