-- The customers that the three exact passes remove.
WITH
    pass1 AS @dedup_pass({0}, tax_id, email_std),
    left1 AS (SELECT * EXCLUDE (kept_id) FROM pass1 WHERE id = kept_id),
    pass2 AS @dedup_pass(left1, full_name_std, phone_std),
    left2 AS (SELECT * EXCLUDE (kept_id) FROM pass2 WHERE id = kept_id),
    pass3 AS @dedup_pass(left2, full_name_std, address_zip5)
SELECT id, 1 AS removed_in_pass, kept_id FROM pass1 WHERE id <> kept_id
UNION ALL SELECT id, 2, kept_id FROM pass2 WHERE id <> kept_id
UNION ALL SELECT id, 3, kept_id FROM pass3 WHERE id <> kept_id
