SELECT
    source_system,
    count(*) AS total_records,
    count(*) FILTER (_schema_valid) AS valid_records,
    total_records - valid_records AS invalid_records,
    @percent(valid_records, total_records) AS schema_pass_rate_pct,
    count(*) FILTER (_quality_passed) AS quality_passed_records,
    total_records - quality_passed_records AS quality_failed_records,
    @percent(quality_passed_records, total_records) AS quality_pass_rate_pct,
    avg(_quality_score) AS mean_quality_score,
    avg((epoch_us(landed_at) - epoch_us(updated_at)) / 3.6e9) AS mean_hours_to_land
FROM customer_raw
JOIN validate_customer_schema USING (row_no)
JOIN quality_gate_customers USING (row_no)
GROUP BY source_system
