SELECT entity_type, lookup_name, count(*) AS total_records, count(key) AS records_with_key,
    count(*) FILTER (found) AS enriched_records,
    @ratio(enriched_records, records_with_key) AS key_match_rate
FROM (
    SELECT 'customer', 'postal', address_zip5, _postal_enriched FROM enrich_customers_postal
    UNION ALL SELECT 'company', 'sic', sic_code, _sic_enriched FROM enrich_companies
    UNION ALL SELECT 'company', 'naics', naics_code, _naics_enriched FROM enrich_companies
    UNION ALL
    SELECT 'company', 'firmographics', duns_number, _firmographics_enriched FROM enrich_companies
) AS lookups(entity_type, lookup_name, key, found)
GROUP BY entity_type, lookup_name
