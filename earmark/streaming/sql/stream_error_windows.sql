-- uses: classified_responses
SELECT kind, date_trunc('hour', fetched_at) AS window_start, count(*) AS response_count,
    count(*) FILTER (reason = 'http_status') AS http_failures, count(*) FILTER (status = 429) AS rate_limited,
    count(*) FILTER (reason = 'invalid_json') AS invalid_json
FROM classified_responses
GROUP BY ALL
