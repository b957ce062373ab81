-- Every raw company row in canonical form.
SELECT
    id,
    row_no,
    @company_name(company_name) AS company_name_std,
    upper(@trim(ticker)) AS ticker_std,
    @trim(duns_number) AS duns_number,
    @trim(sic_code) AS sic_code,
    @trim(naics_code) AS naics_code,
    @trim(website) AS website,
    upper(@tidy(address)) AS address_street,
    upper(@tidy(city)) AS address_city,
    @region(state) AS address_state,
    @zip5(postal_code) AS address_zip5,
    @region(country) AS address_country,
    updated_at
FROM company_raw
