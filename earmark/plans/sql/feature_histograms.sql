-- uses: catalog_values, saved_entries
WITH shares AS (
    SELECT id, feature, (value - min(value) OVER w) / nullif(max(value) OVER w - min(value) OVER w, 0) AS share
    FROM catalog_values
    WINDOW w AS (PARTITION BY feature)
)
SELECT feature, least(floor(coalesce(share, 0) * 20), 19)::INT AS bin, count(DISTINCT id) AS tracks,
    count(user_id) AS entries
FROM shares
LEFT JOIN saved_entries USING (id)
GROUP BY ALL
