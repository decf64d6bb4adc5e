-- Each response once, with the reason why it is unusable, or else its total and elements.
SELECT * EXCLUDE (doc, path),
    CASE
        WHEN status IS DISTINCT FROM 200 THEN 'http_status'
        WHEN doc IS NULL THEN 'invalid_json'
        WHEN json_type(doc, path) IS DISTINCT FROM 'ARRAY' THEN 'wrong_shape'
    END AS reason,
    CASE WHEN kind IN ('listing', 'page') THEN try_cast(doc ->> 'total' AS BIGINT) END AS total,
    CASE WHEN json_type(doc, path) = 'ARRAY' THEN json_extract(doc, path)::JSON[] END AS elements
FROM (
    SELECT DISTINCT *,
        CASE WHEN json_valid(body) THEN body::JSON END AS doc,
        MAP {'listing': '$.items', 'page': '$.items', 'tracks': '$.tracks', 'features': '$.audio_features'}[kind]
            AS path
    FROM responses
)
