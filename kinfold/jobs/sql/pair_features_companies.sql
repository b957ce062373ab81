SELECT
    pair_id, id_left, id_right,
    unnest(@text_features(name, company_name_std)),
    coalesce(@soundex(a.company_name_std) = @soundex(b.company_name_std), false)::DOUBLE
        AS name_soundex_match,
    unnest(@text_features(street, address_street)),
    coalesce(a.address_state = b.address_state, false)::DOUBLE AS state_exact_match,
    coalesce(a.address_zip5 = b.address_zip5, false)::DOUBLE AS zip_exact_match,
    coalesce(a.sic_code = b.sic_code, false)::DOUBLE AS sic_exact_match,
    coalesce(a.duns_number = b.duns_number, false)::DOUBLE AS duns_exact_match
FROM pair_scores JOIN standardize_companies a ON a.id = id_left
JOIN standardize_companies b ON b.id = id_right
WHERE entity_type = 'company'
