-- uses: classified_responses, parse_responses
WITH lookups AS (SELECT p.*, fetched_at FROM parse_responses p JOIN classified_responses USING (response_id))
SELECT t.response_id, f.response_id AS partner_id, len(list_distinct(t.ids))::INT AS tracks,
    len([id FOR id IN list_distinct(t.ids) IF list_contains(f.ids, id)])::INT AS enriched
FROM lookups t
LEFT JOIN lookups f ON f.kind = 'features' AND f.request_key = t.request_key
    AND f.fetched_at BETWEEN t.fetched_at AND t.fetched_at + INTERVAL 3600 SECOND
WHERE t.kind = 'tracks'
QUALIFY row_number() OVER (PARTITION BY t.response_id ORDER BY f.fetched_at, f.response_id) = 1
