-- uses: response_elements
SELECT kind, f.key AS field,
    CASE WHEN f.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN f.type = 'VARCHAR' THEN 'string'
        ELSE lower(f.type) END AS json_type,
    count(*) AS elements, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM response_elements e, json_each(e.element) f
WHERE json_type(e.element) = 'OBJECT'
GROUP BY ALL
