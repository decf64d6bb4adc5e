-- uses: clean_catalog, library_features
WITH fresh AS (FROM library_features WHERE isfinite(COLUMNS(* EXCLUDE (id))::DOUBLE))
SELECT id, 'fresh' AS source, id IN (SELECT id FROM clean_catalog) AS in_catalog, * EXCLUDE (id) FROM fresh
UNION ALL
SELECT id, 'catalog', true, * EXCLUDE (id) FROM clean_catalog ANTI JOIN fresh USING (id)
