"""Feature lists, API page sizes and input table schemas."""

# Numeric track features, in the order used by tuples and vectors.
FEATURES = (
    "popularity",
    "key",
    "mode",
    "time_signature",
    "tempo",
    "acousticness",
    "danceability",
    "energy",
    "instrumentalness",
    "liveness",
    "loudness",
    "speechiness",
    "valence",
)
AUDIO_FEATURES = tuple(name for name in FEATURES if name != "popularity")
# Taste models exclude mode because a binary feature would split every cluster in two.
TASTE_FEATURES = tuple(name for name in FEATURES if name != "mode")
INTEGER_FEATURES = ("popularity", "key", "mode", "time_signature")

# Maximum number of items the music service's API returns per request.
LISTING_SIZE = 50
PAGE_SIZE = 100
LOOKUP_SIZE = 50

AUDIO_COLUMNS_DDL = ", ".join(
    f"{name} bigint" if name in INTEGER_FEATURES else f"{name} double"
    for name in AUDIO_FEATURES
)

CATALOG_TABLES = ("catalog_tracks", "catalog_features")

TABLE_SCHEMAS = {
    "responses": (
        "response_id bigint, kind string, request_key string, endpoint string, page_offset int, "
        "status int, fetched_at timestamp_ntz, body string"
    ),
    "catalog_tracks": "id string, popularity bigint",
    "catalog_features": f"id string, {AUDIO_COLUMNS_DDL}",
    "saved_playlists": "user_id string, playlist_id string, playlist_pos int",
    "saved_items": "playlist_id string, item_pos int, id string, added_at timestamp_ntz",
    "saved_centroids": "user_id string, cluster int, centroid array<double>, fitted_on date",
    "run_requests": "run_id bigint, user_id string, requested_at timestamp_ntz",
    "publish_receipts": (
        "receipt_id bigint, run_id bigint, step string, playlist_id string, status int, "
        "sent_at timestamp_ntz, body string"
    ),
}
