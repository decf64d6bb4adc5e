-- uses: response_elements
WITH observed AS (
    SELECT id, fetched_at, (element ->> 'popularity')::BIGINT AS popularity
    FROM response_elements
    WHERE kind = 'tracks' AND id IS NOT NULL AND (element ->> 'popularity') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, fetched_at ORDER BY response_id DESC, element_pos DESC) = 1
),
stretches AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at)
        - row_number() OVER (PARTITION BY id, popularity ORDER BY fetched_at) AS stretch
    FROM observed
)
SELECT id, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY id ORDER BY min(fetched_at)) AS valid_to,
    popularity, count(*) AS observations
FROM stretches
GROUP BY id, popularity, stretch
