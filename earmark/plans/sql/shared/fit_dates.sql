-- uses: usable_centroids
SELECT user_id, max(fitted_on) AS fitted_on FROM usable_centroids GROUP BY ALL
