-- uses: landed_pages, response_elements
SELECT playlist_id, (page_offset + element_pos)::INT AS item_pos, id,
    CASE WHEN regexp_full_match(element ->> 'added_at', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
        THEN try_strptime(element ->> 'added_at', '%Y-%m-%dT%H:%M:%SZ') END AS added_at
FROM landed_pages
JOIN response_elements USING (response_id)
WHERE expected
