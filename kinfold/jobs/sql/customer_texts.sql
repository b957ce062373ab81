-- The rows of embed_customers without their vectors.
WITH
    texts AS (SELECT *, concat(full_name_std, ' | ', email_std, ' | ', address_street) AS text
        FROM customer_rows),
    earlier AS (SELECT * FROM texts WHERE landed_at < TIMESTAMPTZ '2025-12-01 00:00:00+00')
SELECT id, latest.text AS entity_text,
    CASE WHEN held.text IS NULL THEN 'added' WHEN held.text <> latest.text THEN 'replaced'
        ELSE 'kept' END
        AS upsert_action
FROM @current(texts) latest LEFT JOIN @current(earlier) held USING (id)
