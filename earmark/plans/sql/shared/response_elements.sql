-- uses: classified_responses
SELECT *, CASE WHEN kind = 'page' THEN element ->> '$.track.id' ELSE element ->> 'id' END AS id
FROM (
    SELECT response_id, kind, request_key, page_offset, fetched_at,
        unnest(elements) AS element, generate_subscripts(elements, 1) - 1 AS element_pos
    FROM classified_responses
    WHERE reason IS NULL
)
