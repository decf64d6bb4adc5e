-- uses: saved_entries, clean_catalog
SELECT * FROM (SELECT user_id, id, count(*) AS weight FROM saved_entries GROUP BY ALL) JOIN clean_catalog USING (id)
