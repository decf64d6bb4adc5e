SELECT *
FROM saved_centroids
WHERE len(centroid) = 12 AND len(list_filter(centroid, lambda x: isfinite(x))) = 12
