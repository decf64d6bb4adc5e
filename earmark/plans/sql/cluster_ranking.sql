-- uses: ranked_candidates
SELECT user_id, rank, id, distance FROM ranked_candidates WHERE cluster = 0 AND rank <= 20
