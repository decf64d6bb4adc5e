-- uses: assign_library_tracks, known_tracks
SELECT user_id, id, weight, distance, k.* EXCLUDE (user_id, id, weight)
FROM known_tracks k
JOIN assign_library_tracks USING (user_id, id)
WHERE cluster = 0
