-- uses: top_picks_per_cluster, clean_catalog
SELECT floor(popularity / 10)::BIGINT AS band, count(*) AS catalog_size, count(*) FILTER (n > 0) AS picked_tracks,
    sum(n)::BIGINT AS picks, max(n) AS max_listeners
FROM (
    SELECT id, popularity, count(user_id) AS n
    FROM clean_catalog
    LEFT JOIN top_picks_per_cluster USING (id)
    GROUP BY ALL
)
GROUP BY ALL
