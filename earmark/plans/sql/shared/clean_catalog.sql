-- uses: catalog_inner
SELECT DISTINCT ON (id) *
FROM catalog_inner
WHERE isfinite(COLUMNS(* EXCLUDE (id))::DOUBLE)
ORDER BY ALL
