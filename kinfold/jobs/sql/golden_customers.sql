WITH
    winners AS (
        SELECT golden_id, map_from_entries(list((field_name, value))) AS v,
            map_from_entries(list((field_name, if(value IS NULL, NULL, source_system)))) AS s
        FROM customer_offers WHERE place = 1 GROUP BY golden_id
    ),
    clusters AS (
        SELECT golden_id, count(DISTINCT id) AS members,
            coalesce(min(match_probability), 1) AS weakest
        FROM customer_members LEFT JOIN customer_links ON id = id_left GROUP BY golden_id
    )
SELECT
    golden_id,
    v['full_name_std'] AS full_name_std, s['full_name_std'] AS full_name_std_source,
    v['email_std'] AS email_std, s['email_std'] AS email_std_source,
    v['phone_std'] AS phone_std, s['phone_std'] AS phone_std_source,
    v['address_street'] AS address_street, s['address_street'] AS address_street_source,
    v['address_city'] AS address_city, s['address_city'] AS address_city_source,
    v['address_state'] AS address_state, s['address_state'] AS address_state_source,
    v['address_zip5'] AS address_zip5, s['address_zip5'] AS address_zip5_source,
    v['address_country'] AS address_country, s['address_country'] AS address_country_source,
    members AS _source_record_count,
    weakest AS _confidence_score
FROM winners JOIN clusters USING (golden_id)
