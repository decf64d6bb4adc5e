-- uses: catalog_zscores, saved_entries
SELECT user_id, feature, count(*) AS entries, avg(z) AS mean_z, min(z) AS min_z, max(z) AS max_z
FROM (UNPIVOT catalog_zscores ON COLUMNS(* EXCLUDE (id)) INTO NAME feature VALUE z)
JOIN saved_entries USING (id)
GROUP BY ALL
