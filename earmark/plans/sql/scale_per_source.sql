-- uses: clean_catalog, known_tracks
SELECT source, id, CASE
    WHEN min(COLUMNS(* EXCLUDE (source, id))) OVER w = max(COLUMNS(* EXCLUDE (source, id))) OVER w THEN 0
    ELSE COLUMNS(* EXCLUDE (source, id)) / stddev_samp(COLUMNS(* EXCLUDE (source, id))) OVER w
END
FROM (
    SELECT 'catalog' AS source, * FROM clean_catalog
    UNION ALL
    SELECT 'library:' || user_id, * EXCLUDE (user_id, weight) FROM known_tracks
)
WINDOW w AS (PARTITION BY source)
