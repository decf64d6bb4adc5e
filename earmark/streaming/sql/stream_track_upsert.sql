-- uses: track_popularity, audio_features, latest_elements
SELECT * EXCLUDE (fetched_at, features_at), fetched_at AS popularity_at, features_at
FROM track_popularity
FULL JOIN audio_features USING (id)
LEFT JOIN (SELECT id, fetched_at AS features_at FROM latest_elements WHERE kind = 'features') USING (id)
