WITH layouts AS (
    SELECT *,
        regexp_extract(created_date, '^(\d\d?)/(\d\d?)/(\d{4})$', ['x', 'y', 'year']) AS slashed,
        regexp_extract(created_date, '^(\d{4})(\d\d)(\d\d)$', ['year', 'month', 'day']) AS compact,
        regexp_extract(created_date, '^([A-Za-z]{3} \d\d?, \d{4})$', 1) AS spelled,
        nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS digits
    FROM customer_raw
)
SELECT
    row_no,
    id,
    [day::VARCHAR FOR day IN [
        @iso_date(created_date),
        try_cast(concat_ws('-', slashed.year, slashed.x, slashed.y) AS DATE),
        try_cast(concat_ws('-', slashed.year, slashed.y, slashed.x) AS DATE),
        try_cast(concat_ws('-', compact.year, compact.month, compact.day) AS DATE),
        try_strptime(spelled, '%b %d, %Y')::DATE
    ] IF year(day) >= 1][1] AS created_date_std,
    CASE WHEN country = 'ZA' THEN '+' || regexp_replace(digits, '^0', '27') ELSE @phone(phone) END
        AS phone_std
FROM layouts
