WITH ids AS (
    SELECT 'catalog_tracks' AS dataset, id, count(*) AS n FROM catalog_tracks GROUP BY id
    UNION ALL
    SELECT 'catalog_features', id, count(*) FROM catalog_features GROUP BY id
)
SELECT dataset, coalesce(sum(n), 0)::BIGINT AS row_count, coalesce(sum(n) FILTER (id IS NULL), 0)::BIGINT AS null_ids,
    count(id) AS ids, count(id) FILTER (n > 1) AS repeated_ids, count(id) FILTER (datasets = 1) AS unmatched_ids
FROM (VALUES ('catalog_tracks'), ('catalog_features')) AS names (dataset)
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY id) AS datasets FROM ids) USING (dataset)
GROUP BY dataset
