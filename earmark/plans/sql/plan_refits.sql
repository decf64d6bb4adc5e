-- uses: user_library, saved_entries, usable_centroids
SELECT *, added > 0 OR removed > 0 OR NOT has_model AS refit
FROM (
    SELECT user_id,
        coalesce(sum(greatest(coalesce(f.n, 0) - coalesce(o.n, 0), 0)) FILTER (id IS NOT NULL), 0)::BIGINT AS added,
        coalesce(sum(greatest(coalesce(o.n, 0) - coalesce(f.n, 0), 0)) FILTER (id IS NOT NULL), 0)::BIGINT AS removed,
        bool_or(user_id IN (SELECT user_id FROM usable_centroids)) AS has_model
    FROM (SELECT user_id, id, count(*) AS n FROM saved_entries GROUP BY ALL) o
    FULL JOIN (SELECT user_id, id, count(*) AS n FROM user_library GROUP BY ALL) f USING (user_id, id)
    WHERE user_id IN (SELECT user_id FROM user_library)
    GROUP BY user_id
)
