-- uses: known_tracks, catalog_vectors, usable_centroids
WITH RECURSIVE training AS (SELECT user_id, id, weight, vector FROM known_tracks JOIN catalog_vectors USING (id)),
moves AS (
    SELECT 0 AS iteration, user_id, cluster, centroid, 0::BIGINT AS tracks, 0::BIGINT AS weight FROM usable_centroids
    UNION ALL
    SELECT iteration + 1, user_id, cluster, list(mean ORDER BY slot), any_value(tracks), any_value(weight)
    FROM (
        SELECT iteration, user_id, cluster, slot, sum(weight * vector[slot]) / sum(weight) AS mean,
            count(*) AS tracks, sum(weight) AS weight
        FROM (
            SELECT iteration, t.*,
                min({'distance': list_distance(vector, centroid), 'cluster': cluster}).cluster AS cluster
            FROM training t
            JOIN moves USING (user_id)
            WHERE iteration < 20
            GROUP BY ALL
        ), range(1, 13) AS slots (slot)
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT * EXCLUDE (iteration) FROM moves WHERE iteration = 20
