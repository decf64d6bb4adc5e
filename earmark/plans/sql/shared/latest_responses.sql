-- uses: classified_responses
SELECT *
FROM classified_responses
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY kind, request_key, page_offset ORDER BY fetched_at DESC, response_id DESC) = 1
