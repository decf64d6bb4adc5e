-- uses: track_popularity, audio_features, user_library
SELECT * EXCLUDE (fetched_at)
FROM track_popularity
LEFT JOIN audio_features USING (id)
WHERE id IN (SELECT id FROM user_library)
