WITH filled AS (
    SELECT pair_id, created_days_diff IS NULL AS was_null,
        coalesce(COLUMNS('_(match|sim|len|diff|year|month)$')
            - avg(COLUMNS('_(match|sim|len|diff|year|month)$')) OVER (), 0)
    FROM pair_features_customers
)
SELECT pair_id,
    coalesce(COLUMNS(* EXCLUDE (pair_id, was_null))
        / nullif(stddev_samp(COLUMNS(* EXCLUDE (pair_id, was_null))) OVER (), 0), 0),
    was_null AS created_days_diff_is_null
FROM filled
