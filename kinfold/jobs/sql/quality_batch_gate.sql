WITH failures AS (
    SELECT
        batch_id,
        count(*) AS row_count,
        count(*) FILTER (id IS NULL) AS null_id,
        count(*) FILTER (email IS NULL) AS null_email,
        count(*) FILTER (copies > 1) AS repeated_id,
        count(*) FILTER (status NOT IN ('active', 'inactive', 'suspended', 'closed')) AS bad_status,
        count(*) FILTER (annual_revenue NOT BETWEEN 0 AND 1e9) AS bad_revenue,
        count(*) FILTER (landed_at <= updated_at) AS bad_order,
        count(*) FILTER (NOT regexp_full_match(phone, '\+?[1-9][0-9]{1,14}')) AS bad_phone,
        null_id + null_email + repeated_id + bad_status + bad_revenue + bad_order
            + bad_phone AS failed
    FROM (SELECT *, count(id) OVER (PARTITION BY batch_id, id) AS copies FROM customer_raw)
    GROUP BY batch_id
)
SELECT * EXCLUDE (failed), 1 - failed / (7 * row_count) AS success_rate,
    20 * failed <= 7 * row_count AS promoted
FROM failures
