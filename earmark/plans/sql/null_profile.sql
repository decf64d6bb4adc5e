-- uses: catalog_left, feature_vectors
SELECT count(*) AS row_count, count(*) - count(COLUMNS(* EXCLUDE (has_features))) AS '\0_null_count',
    (SELECT count(*) FROM feature_vectors WHERE features_13 IS NULL) AS null_vector_count
FROM catalog_left
