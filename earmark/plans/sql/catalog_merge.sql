-- uses: clean_catalog, track_popularity, audio_features
WITH incoming AS (
    FROM (SELECT * EXCLUDE (fetched_at) FROM track_popularity JOIN audio_features USING (id))
    WHERE isfinite(COLUMNS(* EXCLUDE (id))::DOUBLE)
),
different AS (FROM incoming EXCEPT FROM clean_catalog)
SELECT *, CASE WHEN id IN (SELECT id FROM clean_catalog) THEN 'updated' ELSE 'inserted' END AS action FROM different
UNION ALL
SELECT *, 'unchanged' FROM clean_catalog ANTI JOIN different USING (id)
