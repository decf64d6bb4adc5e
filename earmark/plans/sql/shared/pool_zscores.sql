-- uses: pool_upsert
SELECT id, CASE
    WHEN min(COLUMNS(* EXCLUDE (id))) OVER () = max(COLUMNS(* EXCLUDE (id))) OVER () THEN 0
    ELSE (COLUMNS(* EXCLUDE (id)) - avg(COLUMNS(* EXCLUDE (id))) OVER ()) / stddev_samp(COLUMNS(* EXCLUDE (id))) OVER ()
END
FROM (SELECT * EXCLUDE (source, in_catalog) FROM pool_upsert)
