-- uses: catalog_left, library_features
SELECT 'catalog' AS source, * EXCLUDE (has_features) FROM catalog_left
UNION ALL BY NAME
SELECT 'fresh' AS source, * FROM library_features
