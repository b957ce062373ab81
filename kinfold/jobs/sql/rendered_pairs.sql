-- The two renderings that llm_prompts puts into each prompt.
WITH rendered AS (
    SELECT id, coalesce(nullif(concat_ws(
        chr(10), '  full_name_std: ' || full_name_std, '  email_std: ' || email_std,
        '  phone_std: ' || phone_std, '  address_street: ' || address_street
    ), ''), '(no data)') AS text
    FROM standardize_customers
)
SELECT pair_id, x.text AS record_a, y.text AS record_b
FROM customer_pairs JOIN rendered x ON x.id = id_left JOIN rendered y ON y.id = id_right
WHERE match_probability BETWEEN 0.3 AND 0.7
