-- uses: latest_responses
SELECT request_key AS playlist_id, total, fetched_at FROM latest_responses WHERE kind = 'page' AND page_offset = 0
