-- uses: publish_resume, outbox_playlists, outbox_tracks
SELECT s.run_id, s.user_id, r.requested_at::DATE AS as_of, s.next_step AS step, s.endpoint,
    CASE s.next_step WHEN 'create' THEN c.body ELSE coalesce(a.body, '{"uris":[],"position":0}') END AS body,
    CASE s.next_step WHEN 'add' THEN coalesce(a.track_count, 0) END AS track_count
FROM publish_resume s
JOIN served_runs r ON r.run_id = s.run_id
JOIN outbox_playlists c ON c.user_id = s.user_id AND c.as_of = r.requested_at::DATE
LEFT JOIN outbox_tracks a ON a.user_id = s.user_id
WHERE s.next_step != 'none'
