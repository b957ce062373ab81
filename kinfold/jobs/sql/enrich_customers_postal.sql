SELECT id, address_zip5, address_city, address_state, city AS ref_city, state AS ref_state, county,
    latitude, longitude, timezone, zip_code IS NOT NULL AS _postal_enriched
FROM standardize_customers LEFT JOIN postal_codes ON zip_code = address_zip5
