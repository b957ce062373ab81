SELECT
    id, row_no, full_name_std, email_std, phone_std, address_street, address_city, address_state,
    address_zip5, address_country, tax_id, annual_revenue, created_date, updated_at, source_system
FROM @current(customer_rows)
