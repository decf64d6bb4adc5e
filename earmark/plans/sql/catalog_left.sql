SELECT *, f.id IS NOT NULL AS has_features FROM catalog_tracks LEFT JOIN catalog_features f USING (id)
