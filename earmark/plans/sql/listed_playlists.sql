-- uses: latest_responses, response_elements
SELECT r.request_key AS user_id, element_pos::INT AS playlist_pos, id AS playlist_id,
    coalesce(total > 50, false) AS truncated
FROM latest_responses r
JOIN response_elements USING (response_id)
WHERE r.kind = 'listing' AND r.page_offset = 0 AND element_pos < 50
