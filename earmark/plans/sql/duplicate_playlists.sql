-- uses: served_runs, made_playlists
SELECT user_id, make_date(year(requested_at), month(requested_at), (day(requested_at) - 1) // 7 * 7 + 1) AS week_start,
    count(DISTINCT playlist_id) AS playlists, count(DISTINCT run_id) AS runs,
    first(playlist_id ORDER BY sent_at, receipt_id) AS first_playlist_id
FROM served_runs
JOIN made_playlists USING (run_id)
GROUP BY ALL
HAVING playlists > 1
