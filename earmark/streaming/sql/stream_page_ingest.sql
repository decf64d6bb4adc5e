-- uses: response_elements
SELECT response_id, element_pos::INT AS element_pos, request_key AS playlist_id, page_offset, id, fetched_at
FROM response_elements
WHERE kind = 'page'
