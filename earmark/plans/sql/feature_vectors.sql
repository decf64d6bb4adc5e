-- uses: catalog_left
SELECT id,
    CASE WHEN len([x FOR x IN every IF isfinite(x)]) = 13 THEN every END AS features_13,
    CASE WHEN len([x FOR x IN modeless IF isfinite(x)]) = 12 THEN modeless END AS features_12
FROM (
    SELECT id, [
        popularity, key, mode, time_signature, tempo, acousticness, danceability, energy, instrumentalness,
        liveness, loudness, speechiness, valence
    ]::DOUBLE[] AS every, every[:2] || every[4:] AS modeless
    FROM catalog_left
)
