-- Every raw customer row with its canonical columns.
SELECT
    * EXCLUDE (name),
    @tidy(name) AS full_name_std,
    lower(@trim(email)) AS email_std,
    @phone(phone) AS phone_std,
    upper(@tidy(address)) AS address_street,
    upper(@tidy(city)) AS address_city,
    @region(state) AS address_state,
    @zip5(postal_code) AS address_zip5,
    @region(country) AS address_country
FROM (SELECT *, concat(first_name, ' ', last_name) AS name FROM customer_raw)
