-- uses: catalog_values, feature_names, usable_centroids, saved_entries
WITH arrived AS (
    SELECT row_number() OVER () AS analysis, *
    FROM (SELECT id, min(popularity) AS popularity FROM catalog_tracks GROUP BY id)
    JOIN catalog_features USING (id)
    WHERE isfinite(COLUMNS(* EXCLUDE (id))::DOUBLE)
),
cells AS (
    FROM (SELECT analysis, id, COLUMNS(* EXCLUDE (analysis, id))::DOUBLE FROM arrived)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (analysis, id))))
),
spreads AS (
    SELECT feature, avg(value) AS mean, CASE WHEN min(value) < max(value) THEN stddev_samp(value) END AS std
    FROM catalog_values
    GROUP BY feature
),
vectors AS (
    SELECT analysis, id, list(coalesce((value - mean) / std, 0) ORDER BY slot) AS vector
    FROM cells
    JOIN feature_names USING (feature)
    LEFT JOIN spreads USING (feature)
    WHERE feature != 'mode'
    GROUP BY ALL
),
assigned AS (
    SELECT user_id, analysis, id, min({'distance': list_distance(vector, centroid), 'cluster': cluster}) AS best
    FROM vectors, usable_centroids
    GROUP BY ALL
)
SELECT user_id, best.cluster,
    row_number() OVER (PARTITION BY user_id, best.cluster ORDER BY min(best.distance), id)::INT AS rank,
    id, min(best.distance) AS distance
FROM assigned
ANTI JOIN saved_entries USING (user_id, id)
GROUP BY user_id, best.cluster, id
QUALIFY rank <= 2
