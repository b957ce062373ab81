SELECT
    golden_id,
    @longest(full_name_std) AS full_name_std,
    @latest(email_std) AS email_std,
    @latest(phone_std) AS phone_std,
    @longest(address_street) AS address_street,
    @commonest(address_city) AS address_city,
    @commonest(address_state) AS address_state,
    @commonest(address_zip5) AS address_zip5,
    @commonest(address_country) AS address_country,
    count(*) AS _source_record_count,
    coalesce(min(weakest), 1) AS _confidence_score
FROM @clustered(surviving_customers, surviving_customer_matches)
LEFT JOIN (
    SELECT id_left AS id, min(_match_confidence) AS weakest FROM surviving_customer_matches
    GROUP BY ALL
) USING (id)
GROUP BY golden_id
