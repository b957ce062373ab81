SELECT
    pair_id, id_left, id_right,
    unnest(@text_features(name, full_name_std)),
    unnest(@text_features(email, email_std)),
    unnest(@text_features(street, address_street)),
    coalesce(a.address_state = b.address_state, false)::DOUBLE AS state_exact_match,
    coalesce(a.address_zip5 = b.address_zip5, false)::DOUBLE AS zip_exact_match,
    coalesce(day_a = day_b, false)::DOUBLE AS created_exact_match,
    abs(day_a - day_b)::DOUBLE AS created_days_diff,
    coalesce(year(day_a) = year(day_b), false)::DOUBLE AS created_same_year,
    coalesce(last_day(day_a) = last_day(day_b), false)::DOUBLE AS created_same_month
FROM (SELECT *, @iso_date(a.created_date) AS day_a, @iso_date(b.created_date) AS day_b
    FROM customer_pairs)
