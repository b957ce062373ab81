SELECT row_no, id, errors = '' AS _schema_valid, errors AS _schema_errors
FROM (
    SELECT *, concat_ws(
        '; ',
        CASE WHEN id IS NULL THEN 'Required field ''id'' is null' END,
        CASE WHEN created_date IS NOT NULL AND @iso_date(created_date) IS NULL
            THEN 'Type mismatch for ''created_date'': expected date' END
    ) AS errors
    FROM customer_raw
)
