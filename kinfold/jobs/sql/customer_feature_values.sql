-- One row per customer pair and feature.
SELECT pair_id, feature_name, value FROM pair_features_customers
UNPIVOT INCLUDE NULLS (value FOR feature_name IN (COLUMNS(* EXCLUDE (pair_id, id_left, id_right))))
