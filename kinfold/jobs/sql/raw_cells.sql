-- One row per business value of the three raw tables.
SELECT *, column_name IN ('annual_revenue', 'price', 'cost') AS is_number,
    NOT is_number AND column_name <> 'updated_at' AS is_text
FROM (@cells(customer_raw) UNION ALL @cells(company_raw) UNION ALL @cells(product_raw))
