SELECT
    message_id, f['id'] AS id, f['company_name'] AS company_name, f['ticker'] AS ticker,
    f['duns_number'] AS duns_number, f['sic_code'] AS sic_code, f['naics_code'] AS naics_code,
    f['address'] AS address, f['city'] AS city, f['state'] AS state,
        f['postal_code'] AS postal_code,
    f['country'] AS country, f['website'] AS website, f['contact_name'] AS contact_name,
    f['contact_email'] AS contact_email, f['contact_phone'] AS contact_phone,
    f['created_date'] AS created_date,
    CASE WHEN regexp_full_match(f['updated_at'], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
        THEN try_cast(f['updated_at'] AS TIMESTAMPTZ) END AS updated_at,
    source_system AS _source_system,
    received_at AS _ingested_at
FROM supplier_messages
LEFT JOIN (
    SELECT message_id, map_from_entries(list((field_name, text))) AS f FROM supplier_entries
    GROUP BY ALL
) USING (message_id)
WHERE document IS NOT NULL
