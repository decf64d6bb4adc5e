-- uses: assigned_tracks, saved_entries
SELECT *, row_number() OVER (PARTITION BY user_id, cluster ORDER BY distance, id)::INT AS rank
FROM assigned_tracks
ANTI JOIN saved_entries USING (user_id, id)
