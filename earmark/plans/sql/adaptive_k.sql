-- uses: saved_entries, catalog_vectors
SELECT user_id, count(*) AS entries, ceil(entries / 10)::BIGINT AS k_wanted, count(DISTINCT vector) AS vectors,
    least(k_wanted, vectors) AS k
FROM saved_entries
LEFT JOIN catalog_vectors USING (id)
GROUP BY user_id
