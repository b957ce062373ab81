SELECT version, id, as_of, row_no, first_name, last_name, email, phone, status
FROM customer_raw
JOIN (VALUES
    (0, TIMESTAMPTZ '2025-04-01 00:00:00+00'), (1, TIMESTAMPTZ '2025-07-01 00:00:00+00'),
    (2, TIMESTAMPTZ '2025-10-01 00:00:00+00'), (3, TIMESTAMPTZ '2026-01-01 00:00:00+00')
) AS versions(version, as_of) ON landed_at <= as_of
WHERE @trim(id) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY version, id ORDER BY landed_at DESC, row_no DESC) = 1
    AND status IS DISTINCT FROM 'closed'
