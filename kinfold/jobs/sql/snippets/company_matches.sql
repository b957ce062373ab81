-- The matches among the neighbours in a table of companies.
SELECT * FROM (
    SELECT
        least(a.id, b.id) AS id_left,
        greatest(a.id, b.id) AS id_right,
        @similarity(a.company_name_std, b.company_name_std) AS sim_company_name_std,
        @similarity(a.address_street, b.address_street) AS sim_address_street,
        @similarity(a.address_zip5, b.address_zip5) AS sim_address_zip5,
        (sim_company_name_std + sim_address_street + sim_address_zip5) / 3 AS _aggregate_similarity,
        0.5 * sim_company_name_std + 0.3 * sim_address_street + 0.2
            * sim_address_zip5 AS _match_confidence
    FROM @neighbors({0}, company_name_std, 200)
)
WHERE round(_aggregate_similarity, 6) >= 0.90
