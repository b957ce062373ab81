WITH by_name AS (
    SELECT field_name, value, @soundex(full_name_std) AS sound, count(*) AS records
    FROM standardize_customers UNPIVOT (value FOR field_name IN (email_std, phone_std))
    GROUP BY ALL
)
SELECT field_name, value, sum(records)::BIGINT AS holders, max(records) / holders AS top_name_share
FROM by_name
WHERE sound IS NOT NULL
GROUP BY field_name, value
HAVING holders >= 5 AND top_name_share <= 0.25
