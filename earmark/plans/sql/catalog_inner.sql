SELECT * FROM catalog_tracks JOIN catalog_features USING (id)
