-- uses: clean_catalog, catalog_inner
SELECT *
FROM clean_catalog
JOIN (
    SELECT id, count(*) AS versions
    FROM (SELECT DISTINCT * FROM catalog_inner WHERE isfinite(COLUMNS(* EXCLUDE (id))::DOUBLE))
    GROUP BY id
) USING (id)
