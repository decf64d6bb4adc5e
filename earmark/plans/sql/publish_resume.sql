-- uses: served_runs, made_playlists
WITH chosen AS (
    SELECT DISTINCT ON (m.run_id) m.run_id, m.playlist_id, a.receipt_id IS NOT NULL AS filled
    FROM made_playlists m
    LEFT JOIN publish_receipts a
        ON a.run_id = m.run_id AND a.playlist_id = m.playlist_id AND a.step = 'add' AND a.status IN (200, 201)
    ORDER BY filled DESC, m.sent_at, m.receipt_id
)
SELECT run_id, user_id, CASE WHEN filled THEN 'none' WHEN NOT filled THEN 'add' ELSE 'create' END AS next_step,
    playlist_id,
    CASE next_step
        WHEN 'add' THEN 'playlists/' || playlist_id || '/tracks'
        WHEN 'create' THEN 'users/' || user_id || '/playlists'
    END AS endpoint,
    (SELECT count(DISTINCT receipt_id) FROM publish_receipts p WHERE p.run_id = r.run_id) AS attempts
FROM served_runs r
LEFT JOIN chosen USING (run_id)
