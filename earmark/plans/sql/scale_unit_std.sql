-- uses: clean_catalog
SELECT id, CASE
    WHEN min(COLUMNS(* EXCLUDE (id))) OVER () = max(COLUMNS(* EXCLUDE (id))) OVER () THEN 0
    ELSE COLUMNS(* EXCLUDE (id)) / stddev_samp(COLUMNS(* EXCLUDE (id))) OVER ()
END
FROM clean_catalog
