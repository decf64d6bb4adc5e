-- uses: usable_centroids, taste_features, catalog_values
SELECT user_id, cluster, feature, centroid[slot] AS z, mean + z * coalesce(std, 0) AS value,
    'euclidean' AS distance_measure
FROM usable_centroids, taste_features
LEFT JOIN (
    SELECT feature, avg(value) AS mean, stddev_samp(value) AS std FROM catalog_values GROUP BY ALL
) USING (feature)
