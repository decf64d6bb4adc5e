-- uses: listed_playlists, page_totals, latest_responses
SELECT playlist_id, p.page_offset, 'playlists/' || playlist_id || '/tracks' AS endpoint,
    response_id IS NOT NULL AS landed
FROM (
    SELECT playlist_id, unnest(range(0, greatest(total, 1), 100))::INT AS page_offset
    FROM (SELECT DISTINCT playlist_id FROM listed_playlists WHERE playlist_id IS NOT NULL)
    LEFT JOIN page_totals USING (playlist_id)
) p
LEFT JOIN latest_responses r ON kind = 'page' AND request_key = playlist_id AND r.page_offset = p.page_offset
