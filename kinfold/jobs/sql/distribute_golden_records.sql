SELECT unnest(['parquet', 'csv']) AS export_format, golden_id AS customer_id, full_name_std,
    email_std,
    phone_std, address_street, address_city, address_state, address_zip5, address_country
FROM golden_customers
