-- uses: clean_catalog
SELECT id, coalesce(
    (COLUMNS(* EXCLUDE (id)) - min(COLUMNS(* EXCLUDE (id))) OVER ())
        / nullif(max(COLUMNS(* EXCLUDE (id))) OVER () - min(COLUMNS(* EXCLUDE (id))) OVER (), 0),
    0.5
)
FROM (SELECT *, abs(loudness) AS abs_loudness FROM clean_catalog)
