-- uses: ranked_candidates
SELECT user_id, cluster, rank, (row_number() OVER (PARTITION BY user_id ORDER BY cluster, rank) - 1)::INT AS pos,
    id, distance
FROM ranked_candidates
WHERE rank <= 2
