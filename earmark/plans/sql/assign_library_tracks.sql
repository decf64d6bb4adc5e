-- uses: assigned_tracks, saved_entries
SELECT * FROM assigned_tracks SEMI JOIN saved_entries USING (user_id, id)
