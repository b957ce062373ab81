WITH
    expected AS (
        SELECT unnest([
            'id', 'company_name', 'ticker', 'duns_number', 'sic_code', 'naics_code', 'address',
                'city',
            'state', 'postal_code', 'country', 'website', 'contact_name', 'contact_email',
            'contact_phone', 'created_date', 'updated_at'
        ]) AS field_name
    ),
    sources AS (
        SELECT source_system, count(*) AS messages FROM supplier_messages
        WHERE document IS NOT NULL GROUP BY ALL
    ),
    fields AS (
        SELECT source_system, field_name FROM sources, expected
        UNION SELECT source_system, field_name FROM supplier_entries
    )
SELECT
    source_system,
    field_name,
    count(message_id) AS present_count,
    messages - present_count AS missing_count,
    count(*) FILTER (kind NOT IN ('VARCHAR', 'NULL')) AS non_string_count,
    min(received_at) AS first_seen_at,
    max(received_at) AS last_seen_at,
    CASE WHEN field_name NOT IN (SELECT * FROM expected) THEN 'extra'
        WHEN non_string_count > 0 THEN 'retyped'
        WHEN missing_count > 0 THEN 'missing'
        ELSE 'none' END AS drift
FROM fields JOIN sources USING (source_system)
LEFT JOIN supplier_entries USING (source_system, field_name)
GROUP BY source_system, field_name, messages
