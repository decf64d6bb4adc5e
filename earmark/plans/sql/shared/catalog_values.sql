-- uses: clean_catalog
FROM (SELECT id, COLUMNS(* EXCLUDE (id))::DOUBLE FROM clean_catalog)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (id))))
