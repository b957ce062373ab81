WITH
    earlier AS (SELECT * FROM customer_raw WHERE landed_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'),
    later AS (SELECT * FROM customer_raw WHERE landed_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00'),
    target AS @current(earlier),
    changes AS @current(later)
SELECT id, row_no, first_name, last_name, email, phone, address, postal_code, status, updated_at,
    merge_action
FROM (
    SELECT *, 'kept' AS merge_action FROM target ANTI JOIN changes USING (id)
    UNION ALL SELECT *, 'inserted' FROM changes ANTI JOIN target USING (id)
    UNION ALL SELECT *, 'updated' FROM changes SEMI JOIN target USING (id)
        WHERE status IS DISTINCT FROM 'closed'
)
