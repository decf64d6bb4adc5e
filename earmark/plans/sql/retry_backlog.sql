-- uses: classified_responses
SELECT response_id, kind, request_key, page_offset, endpoint, status,
    count(*) FILTER (successes_since = 0) OVER request AS failures,
    min(fetched_at) FILTER (successes_since = 0) OVER request AS failing_since,
    bool_or(reason IS NULL) OVER request AS ever_usable
FROM (
    SELECT *, count(*) FILTER (reason IS NULL) OVER backwards AS successes_since, row_number() OVER backwards AS age
    FROM classified_responses
    WINDOW backwards AS (PARTITION BY kind, request_key, page_offset ORDER BY fetched_at DESC, response_id DESC)
)
WINDOW request AS (PARTITION BY kind, request_key, page_offset)
QUALIFY age = 1 AND reason IS NOT NULL
