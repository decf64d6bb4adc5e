-- uses: saved_entries
SELECT user_id, count(*) AS entries, ceil(count(*) / 10)::BIGINT AS k, max(added_at) AS last_added_at
FROM saved_entries
GROUP BY user_id
