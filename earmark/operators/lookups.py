"""Transform parsed batches of track and audio-feature lookups into one row per track."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from earmark.functions.dates import hour_start
from earmark.functions.sql import named_exprs
from earmark.operators.ordering import Ordering
from earmark.operators.responses import get_valid_responses
from earmark.schemas import AUDIO_FEATURES
from earmark.sources.scratch import checkpoint

_ARRIVAL_ORDER = "struct(fetched_at, response_id, element_pos)"


def _explode_elements(parsed: DataFrame, kind: str) -> DataFrame:
    return (
        get_valid_responses(parsed, kind)
        .selectExpr(
            "response_id",
            "fetched_at",
            "posexplode(elements) AS (element_pos, element)",
        )
        .select("response_id", "fetched_at", "element_pos", "element.*")
        .filter("id IS NOT NULL")
    )


def _latest_per_id(parsed: DataFrame, kind: str, columns: Sequence[str]) -> DataFrame:
    latest_expr = f"max_by(struct({', '.join(columns)}), {_ARRIVAL_ORDER})"
    return (
        _explode_elements(parsed, kind)
        .groupBy("id")
        .agg(*named_exprs(last=latest_expr))
        .select("id", "last.*")
    )


def latest_popularity(parsed: DataFrame) -> DataFrame:
    """Return (id, popularity, fetched_at) from the latest record for each track."""
    return _latest_per_id(parsed, "tracks", ["popularity", "fetched_at"])


def latest_audio(parsed: DataFrame) -> DataFrame:
    """Return the id and audio features from the latest record for each track, including null features."""
    return _latest_per_id(parsed, "features", AUDIO_FEATURES)


def latest_tracks(parsed: DataFrame) -> DataFrame:
    """Return each track's latest popularity and audio features in one aggregation. Supports batch and streaming.

    ``popularity_at`` and ``features_at`` hold the latest fetch time of each lookup kind, or null if there is none.
    """
    zipped_expr = "arrays_zip(coalesce(tracks.tracks, array()), coalesce(features.audio_features, array()))"
    elements = parsed.selectExpr(
        "response_id", "fetched_at", f"posexplode({zipped_expr}) AS (element_pos, pair)"
    )
    return (
        elements.selectExpr("*", "pair['0'] AS track", "pair['1'] AS audio")
        .selectExpr("*", "coalesce(track.id, audio.id) AS id")
        .filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            *named_exprs(
                popularity=f"max_by(track.popularity, IF(track IS NULL, NULL, {_ARRIVAL_ORDER}))",
                audio=f"max_by(audio, IF(audio IS NULL, NULL, {_ARRIVAL_ORDER}))",
                popularity_at="max(IF(track IS NULL, NULL, fetched_at))",
                features_at="max(IF(audio IS NULL, NULL, fetched_at))",
            )
        )
        .selectExpr(
            "id",
            "popularity",
            *(f"audio.{name}" for name in AUDIO_FEATURES),
            "popularity_at",
            "features_at",
        )
    )


def fetched_tracks(parsed: DataFrame) -> DataFrame:
    """Return the id and 13 features of every track with a popularity lookup; audio features may be null."""
    return (
        latest_tracks(parsed)
        .filter("popularity_at IS NOT NULL")
        .drop("popularity_at", "features_at")
    )


def lookup_batches(parsed: DataFrame) -> DataFrame:
    """Return valid lookups of both kinds with the distinct ``ids`` in each response. Supports batch and streaming."""
    ids_expr = "array_distinct(array_compact(coalesce(tracks.tracks.id, features.audio_features.id)))"
    return parsed.filter(
        "tracks.tracks IS NOT NULL OR features.audio_features IS NOT NULL"
    ).selectExpr(
        "response_id", "kind", "request_key", "fetched_at", f"{ids_expr} AS ids"
    )


def unanswered_ids(parsed: DataFrame) -> DataFrame:
    """Return, per lookup kind, the ids that valid lookups requested but never returned."""
    # A null id is sent to the service as the string "None".
    unanswered_expr = (
        "array_except(split(request_key, ','), concat(ids, array('', 'None')))"
    )
    return (
        lookup_batches(parsed)
        .selectExpr(
            "response_id",
            "kind",
            "fetched_at",
            "ids",
            f"{unanswered_expr} AS unanswered",
        )
        .distinct()
        .selectExpr(
            "kind",
            "fetched_at",
            "size(ids) AS described",
            "concat(ids, unanswered) AS mentioned",
        )
        .selectExpr(
            "kind", "fetched_at", "described", "posexplode(mentioned) AS (pos, id)"
        )
        .groupBy("kind", "id")
        .agg(
            *named_exprs(
                requests="count(*)",
                last_requested_at="max(fetched_at)",
                known="any(pos < described)",
            )
        )
        .filter("NOT known")
        .drop("known")
    )


def popularity_periods(parsed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period in which a track's observed popularity was unchanged."""
    observations = checkpoint(
        _explode_elements(parsed, "tracks")
        .filter("popularity IS NOT NULL")
        .groupBy("id", "fetched_at")
        .agg(*named_exprs(popularity=f"max_by(popularity, {_ARRIVAL_ORDER})"))
    )
    per_track = Ordering.within(observations, ["id"])
    order_by = ["fetched_at"]
    # Append a sentinel row after each track's last observation so its current period needs no special case.
    sentinels = observations.select("id").distinct()
    order_by = ["fetched_at IS NULL", *order_by]
    timeline = per_track.number(
        observations.unionByName(sentinels, allowMissingColumns=True),
        order_by,
        "serial",
    )
    timeline = per_track.neighbour(timeline, order_by, "popularity", -1, "previous")
    changes = timeline.filter("popularity IS DISTINCT FROM previous")
    periods = per_track.neighbour(
        changes, order_by, "struct(fetched_at, serial)", 1, "successor"
    )
    return periods.filter("successor IS NOT NULL").selectExpr(
        "id",
        "fetched_at AS valid_from",
        "successor.fetched_at AS valid_to",
        "popularity",
        "successor.serial - serial AS observations",
    )


def join_lookups_asof(batches: DataFrame) -> DataFrame:
    """As-of join each track lookup to the first feature lookup for the same ids within the following hour.

    Both sides are deduplicated by request key and timestamp, then scanned in descending time order within hourly
    buckets, so a frequently requested batch causes neither join fan-out nor a large window partition.
    """
    track_lookups = batches.filter("kind = 'tracks'").dropDuplicates(["response_id"])
    track_keys = (
        track_lookups.select("request_key", "fetched_at")
        .distinct()
        .withColumn("hour", hour_start("fetched_at"))
    )
    feature_lookups = (
        batches.filter("kind = 'features'")
        .groupBy("request_key", "fetched_at")
        .agg(
            *named_exprs(
                offer="min_by(struct(response_id, fetched_at, ids), response_id)"
            )
        )
        .withColumn("own_hour", hour_start("fetched_at"))
        .selectExpr(
            "* EXCEPT (own_hour)",
            "explode(array(own_hour, own_hour - INTERVAL 1 HOUR)) AS hour",
        )
    )
    window_spec = (
        "PARTITION BY request_key, hour ORDER BY fetched_at DESC, offer IS NULL"
    )
    matches = (
        track_keys.unionByName(feature_lookups, allowMissingColumns=True)
        .selectExpr(
            "*",
            f"last(offer, true) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS partner",
        )
        .filter("offer IS NULL AND partner.fetched_at <= fetched_at + INTERVAL 1 HOUR")
        .select("request_key", "fetched_at", "partner")
    )
    return track_lookups.join(
        matches, ["request_key", "fetched_at"], "left"
    ).selectExpr(
        "response_id",
        "partner.response_id AS partner_id",
        "size(ids) AS tracks",
        "IF(partner IS NULL, 0, size(array_intersect(ids, partner.ids))) AS enriched",
    )
