WITH keys AS (
    SELECT id, unnest(['zip', 'prefix', 'soundex']) AS pass,
        unnest(['', address_state, address_state]) AS area,
        unnest([address_zip5, left(company_name_std, 3), @soundex(company_name_std)]) AS key
    FROM standardize_companies
)
SELECT a.id AS id_left, b.id AS id_right, bool_or(pass = 'zip') AS by_zip,
    bool_or(pass = 'prefix') AS by_prefix, bool_or(pass = 'soundex') AS by_soundex
FROM keys a JOIN keys b USING (pass, area, key)
WHERE a.id < b.id
GROUP BY ALL
