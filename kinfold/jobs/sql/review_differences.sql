SELECT *, @similarity(value_left, value_right) AS similarity
FROM (
    SELECT pair_id,
        unnest(['full_name_std', 'email_std', 'phone_std', 'address_street']) AS field_name,
        unnest([a.full_name_std, a.email_std, a.phone_std, a.address_street]) AS value_left,
        unnest([b.full_name_std, b.email_std, b.phone_std, b.address_street]) AS value_right
    FROM customer_pairs SEMI JOIN uncertain_pairs USING (pair_id)
)
WHERE value_left IS DISTINCT FROM value_right
