-- uses: page_items, playlist_completeness
SELECT playlist_id, id, coalesce(o.n, 0) AS old_count, coalesce(f.n, 0) AS new_count,
    CASE WHEN o.n IS NULL THEN 'added' WHEN f.n IS NULL THEN 'removed' ELSE 'recounted' END AS change
FROM (SELECT playlist_id, id, count(DISTINCT item_pos) AS n FROM saved_items GROUP BY ALL) o
FULL JOIN (SELECT playlist_id, id, count(*) AS n FROM page_items GROUP BY ALL) f USING (playlist_id, id)
WHERE id IS NOT NULL AND o.n IS DISTINCT FROM f.n
    AND playlist_id IN (SELECT playlist_id FROM playlist_completeness WHERE complete)
