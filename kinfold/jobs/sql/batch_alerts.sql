WITH loads AS (
    SELECT source_system, batch_id, avg(_quality_passed::INT) AS pass_rate,
        (epoch_us(max(landed_at)) - epoch_us(min(landed_at))) / 1e6 AS seconds,
        count(*) / lag(count(*)) OVER (PARTITION BY source_system ORDER BY min(landed_at), batch_id)
            AS volume
    FROM customer_raw JOIN quality_gate_customers USING (row_no)
    GROUP BY source_system, batch_id
)
SELECT source_system, batch_id, alert_type, measured, threshold::DOUBLE AS threshold,
    'warning' AS severity
FROM loads, LATERAL (VALUES
    ('low_pass_rate', pass_rate, 0.8, pass_rate < 0.8),
    ('slow_load', seconds, 3600, seconds > 3600),
    ('volume_drop', volume, 0.5, volume < 0.5)
) AS alerts(alert_type, measured, threshold, fires)
WHERE fires
