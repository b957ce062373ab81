-- The letters of dead_letter_replay, without their stored data.
SELECT row_no, v.id AS record_id, 'schema_validation' AS phase, _schema_errors AS error_message,
    created_date_std::DATE AS repaired_date,
        v.id IS NOT NULL AND repaired_date IS NOT NULL AS resolved,
    1::BIGINT AS retry_count
FROM validate_customer_schema v JOIN normalize_dates_phones USING (row_no)
WHERE NOT _schema_valid
