SELECT id, later.golden_id, earlier.golden_id AS previous_golden_id,
    CASE WHEN earlier.row_no IS NULL THEN 'new' WHEN earlier.row_no <> later.row_no THEN 'changed'
        ELSE 'unchanged' END AS record_state
FROM @clustered(standardize_customers, fuzzy_match_zip_blocks) later
LEFT JOIN members_before_december earlier USING (id)
