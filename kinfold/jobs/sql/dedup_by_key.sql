SELECT
    first(row_no ORDER BY landed_at, id NULLS LAST, row_no) AS first_row_no,
    first(row_no ORDER BY landed_at DESC, id NULLS LAST, row_no) AS last_row_no,
    first(row_no ORDER BY updated_at DESC NULLS LAST, id NULLS LAST, row_no) AS most_recent_row_no,
    md5(e || '|' || p) AS _dedup_key,
    count(*) AS row_count
FROM (SELECT *, coalesce(email, '') AS e, coalesce(phone, '') AS p FROM customer_raw)
GROUP BY e, p, CASE WHEN e = '' AND p = '' THEN row_no END
