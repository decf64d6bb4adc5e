-- uses: catalog_inner, feature_names
WITH cells AS (
    FROM (SELECT id, COLUMNS(* EXCLUDE (id))::DOUBLE FROM catalog_inner)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (id))))
)
SELECT f.feature, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS min_value, max(value) AS max_value
FROM feature_names f
LEFT JOIN cells c ON c.feature = f.feature AND isfinite(value)
GROUP BY ALL
