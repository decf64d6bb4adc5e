-- uses: catalog_values
SELECT id, feature, value AS raw_value, (value - avg(value) OVER w) / nullif(stddev_samp(value) OVER w, 0) AS z
FROM catalog_values
WHERE feature IN ('key', 'tempo')
WINDOW w AS (PARTITION BY feature)
QUALIFY abs(z) > 3
