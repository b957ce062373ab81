WITH scored AS (SELECT * FROM standardize_customers JOIN quality_gate_customers USING (row_no, id))
SELECT id, _quality_score, removed_in_pass, kept_id
FROM scored LEFT JOIN @customer_duplicates(scored) USING (id)
