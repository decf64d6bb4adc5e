-- uses: classified_responses, response_elements
SELECT kind, id, count(DISTINCT response_id) AS requests, max(fetched_at) AS last_requested_at
FROM (
    SELECT kind, response_id, fetched_at, unnest(string_split(request_key, ',')) AS id
    FROM classified_responses
    WHERE reason IS NULL AND kind IN ('tracks', 'features')
)
ANTI JOIN response_elements USING (kind, id)
WHERE id NOT IN ('', 'None')
GROUP BY ALL
