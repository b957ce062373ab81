-- One row with what each stage of the customer run lets through.
SELECT
    count(*) AS delivered,
    count(*) FILTER (_schema_valid) AS valid,
    count(*) FILTER (_quality_passed) AS promoted,
    coalesce(avg(_quality_score) FILTER (_schema_valid), 0) AS mean_score,
    (SELECT count(*) FROM promoted_customers) AS records,
    (SELECT count(*) FROM surviving_customers) AS survivors,
    (SELECT count(*) FROM surviving_customer_matches) AS matches,
    (SELECT coalesce(avg(_match_confidence), 0) FROM surviving_customer_matches) AS mean_confidence,
    (SELECT count(*) FROM resolve_customers) AS golden
FROM validate_customer_schema JOIN quality_gate_customers USING (row_no)
