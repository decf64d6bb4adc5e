-- uses: catalog_values, feature_names, track_popularity, audio_features
WITH looked_up AS (SELECT * EXCLUDE (fetched_at) FROM track_popularity FULL JOIN audio_features USING (id)),
fresh AS (
    FROM (SELECT id, COLUMNS(* EXCLUDE (id))::DOUBLE FROM looked_up)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (id))))
),
gaps AS (
    SELECT feature, abs(f.value - c.value) AS gap FROM fresh f JOIN catalog_values c USING (id, feature)
    WHERE isfinite(f.value)
)
SELECT feature, count(gap) AS compared, count(*) FILTER (gap > 0) AS changed,
    avg(gap) AS mean_abs_change, max(gap) AS max_abs_change
FROM feature_names
LEFT JOIN gaps USING (feature)
GROUP BY ALL
