-- uses: top_picks_per_cluster, usable_centroids, catalog_vectors, taste_features
SELECT user_id, cluster, id, centroid, list(vector[slot] - centroid[slot] ORDER BY slot) AS offsets, distance,
    first(feature ORDER BY abs(vector[slot] - centroid[slot]) DESC, slot) AS farthest_feature
FROM top_picks_per_cluster
JOIN usable_centroids USING (user_id, cluster)
JOIN catalog_vectors USING (id), taste_features
GROUP BY ALL
