-- Each id's current version among the rows that pass the quality gate.
WITH promoted AS (SELECT * FROM customer_rows JOIN quality_gate_customers USING (row_no, id)
    WHERE _quality_passed)
SELECT * FROM @current(promoted)
