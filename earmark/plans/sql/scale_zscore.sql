-- uses: catalog_inner
WITH finite AS (
    SELECT id, CASE WHEN isfinite(COLUMNS(* EXCLUDE (id))::DOUBLE) THEN COLUMNS(* EXCLUDE (id)) END FROM catalog_inner
)
SELECT id, CASE
    WHEN COLUMNS(* EXCLUDE (id)) IS NULL THEN NULL
    WHEN min(COLUMNS(* EXCLUDE (id))) OVER () = max(COLUMNS(* EXCLUDE (id))) OVER () THEN 0
    ELSE (COLUMNS(* EXCLUDE (id)) - avg(COLUMNS(* EXCLUDE (id))) OVER ()) / stddev_samp(COLUMNS(* EXCLUDE (id))) OVER ()
END
FROM finite
