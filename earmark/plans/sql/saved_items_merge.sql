-- uses: page_items, playlist_completeness
WITH fetched AS (SELECT playlist_id FROM playlist_completeness WHERE complete)
SELECT *, true AS refreshed FROM page_items SEMI JOIN fetched USING (playlist_id)
UNION ALL
SELECT DISTINCT *, false FROM saved_items ANTI JOIN fetched USING (playlist_id)
