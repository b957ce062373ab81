-- The rows that validate_formats quarantines, without the time at which it did.
SELECT row_no, id, created_date, email,
    CASE WHEN @iso_date(created_date) IS NULL THEN 'Invalid date format'
        WHEN NOT @is_email(email) THEN 'Invalid email format' END AS failure_reason
FROM customer_raw
WHERE failure_reason IS NOT NULL
