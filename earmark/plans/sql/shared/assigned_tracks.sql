-- uses: catalog_vectors, usable_centroids
-- Every catalog track at every subscriber's nearest centroid.
SELECT user_id, id, best.cluster, best.distance
FROM (
    SELECT user_id, id, min({'distance': list_distance(vector, centroid), 'cluster': cluster}) AS best
    FROM catalog_vectors, usable_centroids
    GROUP BY ALL
)
