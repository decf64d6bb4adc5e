-- uses: listed_playlists, page_items
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY playlist_pos, item_pos) - 1)::INT AS pos,
    playlist_id, id
FROM listed_playlists
JOIN page_items USING (playlist_id)
