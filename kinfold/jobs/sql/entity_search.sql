WITH hits AS (
    SELECT *, CASE WHEN golden_id = text THEN 1.0
        WHEN contains(lower(full_name_std), lower(text)) THEN 0.8 END::DOUBLE AS relevance
    FROM golden_customers,
        (VALUES ('by_name', 'AR', 20, 20), ('by_id', 'CUST-0000000000', 20, 0),
            ('list', NULL, 100, 100))
        AS requests(request_name, text, page_size, skipped)
    WHERE text IS NULL OR relevance IS NOT NULL
)
SELECT request_name,
    row_number() OVER (PARTITION BY request_name ORDER BY relevance DESC, golden_id)
        AS hit_position,
    golden_id, full_name_std, email_std, relevance,
        count(*) OVER (PARTITION BY request_name) AS total_hits
FROM hits
QUALIFY hit_position BETWEEN skipped + 1 AND skipped + page_size
