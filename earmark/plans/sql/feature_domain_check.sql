SELECT id, feature,
    CASE
        WHEN value IS NULL THEN 'missing'
        WHEN NOT isfinite(value) THEN 'not_finite'
        WHEN CASE
            WHEN feature = 'mode' THEN value NOT IN (0, 1)
            WHEN feature = 'loudness' THEN value > 0
            WHEN feature NOT IN ('key', 'time_signature', 'tempo') THEN value < 0 OR value > 1
        END THEN 'out_of_range'
    END AS problem,
    count(*) AS row_count
FROM (SELECT id, COLUMNS(* EXCLUDE (id))::DOUBLE FROM catalog_features)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (id))))
WHERE id IS NOT NULL AND problem IS NOT NULL
GROUP BY ALL
