-- uses: assign_library_tracks, catalog_vectors
WITH labelled AS (FROM assign_library_tracks JOIN catalog_vectors USING (id)),
means AS (
    SELECT t.user_id, t.id, t.cluster, o.cluster AS other, avg(list_distance(t.vector, o.vector)) AS mean
    FROM labelled t
    JOIN labelled o ON o.user_id = t.user_id AND o.id != t.id
    GROUP BY ALL
),
sides AS (
    SELECT user_id, id, cluster, min(mean) FILTER (other = cluster) AS a, min(mean) FILTER (other != cluster) AS b
    FROM means
    GROUP BY ALL
)
SELECT user_id, count(DISTINCT cluster) AS clusters, count(*) AS tracks,
    avg(CASE WHEN a IS NULL OR greatest(a, b) = 0 THEN 0 ELSE (b - a) / greatest(a, b) END) AS silhouette
FROM sides
GROUP BY user_id
HAVING clusters >= 2
