WITH
    deliveries AS (
        SELECT id, message_id AS row_no, updated_at,
            @company_name(company_name) AS company_name_std, @tidy(contact_name) AS full_name_std,
            lower(@trim(contact_email)) AS email_std, @phone(contact_phone) AS phone_std,
            @region(state) AS address_state, @zip5(postal_code) AS address_zip5
        FROM ingest_supplier_json
    ),
    records AS @current(deliveries),
    links AS (
        SELECT a.id AS id_left, b.id AS id_right FROM @same_area(records)
        WHERE round(
            (@similarity(a.full_name_std, b.full_name_std) + @similarity(a.email_std, b.email_std))
                / 2, 6
        ) >= 0.85
    )
SELECT
    golden_id,
    @longest(company_name_std) AS company_name_std,
    @longest(full_name_std) AS full_name_std,
    @latest(email_std) AS email_std,
    @latest(phone_std) AS phone_std,
    count(*) AS _source_record_count
FROM @clustered(records, links)
GROUP BY golden_id
