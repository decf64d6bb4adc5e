-- uses: catalog_values, feature_names
SELECT f.feature AS feature_a, g.feature AS feature_b, count(a.id) AS n,
    CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END AS correlation
FROM feature_names f
JOIN feature_names g ON f.feature < g.feature
LEFT JOIN catalog_values a ON a.feature = f.feature
LEFT JOIN catalog_values b ON b.feature = g.feature AND b.id = a.id
GROUP BY ALL
