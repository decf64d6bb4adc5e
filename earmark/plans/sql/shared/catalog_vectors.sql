-- uses: catalog_zscores
SELECT id, [
    popularity, key, time_signature, tempo, acousticness, danceability, energy, instrumentalness, liveness,
    loudness, speechiness, valence
] AS vector
FROM catalog_zscores
