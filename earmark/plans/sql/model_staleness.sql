-- uses: fit_dates, saved_entries, assign_library_tracks
SELECT user_id, fitted_on,
    count(distance) FILTER (NOT is_new) AS old_entries, count(distance) FILTER (is_new) AS new_entries,
    avg(distance) FILTER (NOT is_new) AS old_distance, avg(distance) FILTER (is_new) AS new_distance
FROM (
    SELECT *, coalesce(added_at::DATE > fitted_on, false) AS is_new
    FROM fit_dates
    LEFT JOIN saved_entries USING (user_id)
    LEFT JOIN assign_library_tracks USING (user_id, id)
)
GROUP BY ALL
