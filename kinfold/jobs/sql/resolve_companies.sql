WITH
    promoted AS (
        SELECT company_rows.* FROM company_rows JOIN company_raw USING (row_no)
        WHERE company_name IS NOT NULL
            AND (created_date IS NULL OR @iso_date(created_date) <= DATE '2026-01-01')
    ),
    survivors AS (
        SELECT *, list_count([UNPACK(COLUMNS(*)::VARCHAR)]) AS filled FROM @current(promoted)
        QUALIFY coalesce(duns_number, ticker_std) IS NULL OR id = min(id)
            OVER (PARTITION BY duns_number, ticker_std)
    ),
    links AS @company_matches(survivors)
SELECT
    golden_id,
    @longest(company_name_std) AS company_name_std,
    @latest(ticker_std) AS ticker_std,
    @latest(duns_number) AS duns_number,
    @latest(website) AS website,
    @commonest(sic_code) AS sic_code,
    first(address_street ORDER BY filled DESC, id)
        FILTER (address_street IS NOT NULL) AS address_street,
    @commonest(address_city) AS address_city,
    @commonest(address_state) AS address_state,
    @commonest(address_country) AS address_country,
    count(*) AS _source_record_count
FROM @clustered(survivors, links)
GROUP BY golden_id
