-- uses: response_elements
SELECT *
FROM response_elements
WHERE id IS NOT NULL AND kind IN ('tracks', 'features')
QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY fetched_at DESC, response_id DESC, element_pos DESC) = 1
