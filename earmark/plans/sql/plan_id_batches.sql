-- uses: saved_entries
SELECT user_id, (place // 50)::INT AS batch, count(*)::INT AS id_count, string_agg(id, ',' ORDER BY place) AS ids
FROM (
    SELECT user_id, id, row_number() OVER (PARTITION BY user_id ORDER BY min([playlist_pos, item_pos])) - 1 AS place
    FROM saved_entries
    WHERE id IS NOT NULL
    GROUP BY user_id, id
)
GROUP BY ALL
