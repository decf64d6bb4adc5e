-- uses: saved_entries, clean_catalog
SELECT place // 50 AS batch, count(*)::INT AS id_count, string_agg(id, ',' ORDER BY place) AS ids
FROM (
    SELECT id, row_number() OVER (ORDER BY count(DISTINCT user_id) DESC, id) - 1 AS place
    FROM saved_entries
    ANTI JOIN clean_catalog USING (id)
    WHERE id IS NOT NULL
    GROUP BY id
)
GROUP BY ALL
