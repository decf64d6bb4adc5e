-- uses: feature_names
SELECT feature, row_number() OVER (ORDER BY slot) AS slot FROM feature_names WHERE feature != 'mode'
