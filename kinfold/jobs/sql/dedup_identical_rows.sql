SELECT row_no, id, first_name, last_name, email, phone, updated_at, landed_at,
    count(*) OVER alike AS copies
FROM customer_raw
WINDOW alike AS (
    PARTITION BY id, first_name, last_name, email, phone, tax_id, address, city, state, postal_code,
        country, status, annual_revenue, created_date, updated_at
)
QUALIFY row_number() OVER (alike ORDER BY landed_at, row_no) = 1
