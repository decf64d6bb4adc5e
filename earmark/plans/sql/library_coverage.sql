-- uses: saved_entries, clean_catalog
SELECT user_id, count(item_pos) AS entries, count(item_pos) - count(e.id) AS null_entries,
    count(DISTINCT c.id) AS known_ids, count(DISTINCT e.id) - count(DISTINCT c.id) AS unknown_ids,
    count(e.id) - count(DISTINCT e.id) AS repeats,
    (SELECT count(*) FROM clean_catalog) - count(DISTINCT c.id) AS candidates
FROM (SELECT DISTINCT user_id FROM saved_playlists)
LEFT JOIN saved_entries e USING (user_id)
LEFT JOIN clean_catalog c ON c.id = e.id
GROUP BY user_id
