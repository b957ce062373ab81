SELECT day::DATE AS check_date, count(audit_id) AS new_labels, new_labels >= 500 AS should_retrain
FROM generate_series(TIMESTAMP '2025-01-02', TIMESTAMP '2026-01-01', INTERVAL 1 DAY)
    AS calendar(day)
LEFT JOIN valid_decisions ON action IN ('approve', 'reject')
    AND epoch_us(decided_at) > epoch_us(day - INTERVAL 7 DAY)
        AND epoch_us(decided_at) <= epoch_us(day)
GROUP BY day
