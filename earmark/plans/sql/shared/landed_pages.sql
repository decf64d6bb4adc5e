-- uses: latest_responses, page_totals
SELECT t.playlist_id, t.total, p.response_id, len(p.elements) AS entries,
    list_contains(range(0, greatest(t.total, 1), 100), p.page_offset) AS expected
FROM page_totals t
JOIN latest_responses p ON p.kind = 'page' AND p.request_key = t.playlist_id AND p.page_offset IS NOT NULL
