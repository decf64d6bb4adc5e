-- uses: top_picks_per_cluster, catalog_vectors, known_tracks
SELECT p.user_id, p.id, cluster, k.id AS because_id, list_distance(v.vector, k.vector) AS because_distance
FROM top_picks_per_cluster p
JOIN catalog_vectors v ON v.id = p.id
LEFT JOIN (FROM known_tracks JOIN catalog_vectors USING (id)) k ON k.user_id = p.user_id
QUALIFY row_number() OVER (PARTITION BY p.user_id, p.id ORDER BY because_distance, because_id) = 1
