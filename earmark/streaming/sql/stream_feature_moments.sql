SELECT feature, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS min_value, max(value) AS max_value
FROM (SELECT id, COLUMNS(* EXCLUDE (id))::DOUBLE FROM catalog_features)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (id))))
WHERE id IS NOT NULL AND isfinite(value)
GROUP BY feature
