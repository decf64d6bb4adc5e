-- uses: classified_responses
SELECT response_id, kind, request_key, total, len(elements)::INT AS element_count,
    [json_extract_string(e, CASE WHEN kind = 'page' THEN '$.track.id' ELSE '$.id' END) FOR e IN elements] AS ids
FROM classified_responses
WHERE reason IS NULL
