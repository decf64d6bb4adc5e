SELECT *
FROM (SELECT DISTINCT * FROM saved_playlists WHERE playlist_pos < 50)
JOIN (SELECT DISTINCT * FROM saved_items) USING (playlist_id)
