SELECT 'freshness_hours' AS check_name,
    (epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(max(updated_at)))
        / 3.6e9 AS measured,
    1::DOUBLE AS target, coalesce(measured > 1, true) AS breached, 'P1' AS severity
FROM standardize_customers
UNION ALL
SELECT name || '_completeness', share, 0.95, coalesce(share < 0.95, true), 'P2'
FROM (
    SELECT unnest(['name', 'email', 'phone']) AS name,
        unnest([count(full_name_std), count(email_std), count(phone_std)])
            / nullif(count(*), 0) AS share
    FROM golden_customers
)
