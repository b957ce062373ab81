SELECT
    table_name,
    column_name,
    CASE
        WHEN column_name IN (
            'id', 'first_name', 'last_name', 'email', 'phone', 'tax_id', 'city', 'state',
            'postal_code', 'country', 'company_name', 'product_name', 'sku'
        ) THEN column_name
        WHEN column_name = 'contact_email' THEN 'email'
        WHEN column_name = 'contact_name' THEN 'full_name'
        WHEN column_name = 'manufacturer' THEN 'company_name'
        WHEN column_name = 'address' THEN 'street_address'
        WHEN column_name = 'website' THEN 'url'
        WHEN column_name IN ('ticker', 'duns_number') THEN 'company_id'
        WHEN column_name IN ('sic_code', 'naics_code') THEN 'industry_code'
        WHEN column_name IN ('price', 'cost') THEN 'price'
        WHEN column_name = 'status' THEN 'is_active'
        WHEN column_name = 'created_date' THEN 'date_created'
        WHEN column_name = 'updated_at' THEN 'date_updated'
        WHEN distinct_ratio > 0.9 AND null_ratio < 0.1 AND avg_length > 8 THEN 'id'
    END AS role,
    regexp_matches(column_name, 'email|phone') OR at_signs > 0 AS is_pii,
    null_ratio > 0.2 AS high_null_rate,
    coalesce(max_length = 0, false) AS all_empty,
    max_length IS NOT NULL AND distinct_ratio = 1 AND total_count > 100 AS unique_per_row
FROM profile_columns
JOIN (
    SELECT table_name, column_name, count(*) FILTER (value LIKE '%@%') AS at_signs FROM raw_cells
    GROUP BY ALL
) USING (table_name, column_name)
