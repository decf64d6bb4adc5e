-- uses: saved_entries
SELECT user_id, count(playlist_id) AS playlists, coalesce(sum(pages), 0)::BIGINT AS page_requests,
    coalesce(2 * ceil(max(ids) / 50), 0)::BIGINT AS lookup_requests,
    1 + page_requests + lookup_requests AS total_requests
FROM (SELECT DISTINCT user_id FROM saved_playlists) u
LEFT JOIN (
    SELECT user_id, playlist_pos, playlist_id, greatest(ceil(count(DISTINCT item_pos) / 100), 1) AS pages
    FROM saved_playlists
    LEFT JOIN saved_items USING (playlist_id)
    WHERE playlist_pos < 50 AND playlist_id IS NOT NULL
    GROUP BY ALL
) USING (user_id)
LEFT JOIN (SELECT user_id, count(DISTINCT id) AS ids FROM saved_entries GROUP BY ALL) USING (user_id)
GROUP BY user_id
