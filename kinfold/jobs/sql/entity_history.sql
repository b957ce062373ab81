WITH
    states AS (
        SELECT *, [first_name, last_name, email, phone, address, postal_code, status] AS tracked
        FROM customer_raw
        WHERE @trim(id) IS NOT NULL AND updated_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY row_no DESC) = 1
    ),
    starts AS (
        SELECT * FROM states
        QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY id ORDER BY updated_at)
    )
SELECT id, row_number() OVER in_time AS version, updated_at AS valid_from,
    lead(updated_at) OVER in_time AS valid_to, first_name, last_name, email, phone, address,
        postal_code, status
FROM starts
WINDOW in_time AS (PARTITION BY id ORDER BY updated_at)
