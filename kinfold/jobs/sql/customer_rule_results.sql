-- One row per raw customer row and quality rule.
SELECT row_no, id, rules.*
FROM customer_rows, LATERAL (VALUES
    (1, 'id_not_null', 'error', 'completeness', id IS NOT NULL),
    (2, 'id_not_blank', 'error', 'completeness', @trim(id) IS NOT NULL),
    (3, 'created_date_valid', 'error', 'validity',
        created_date IS NULL OR coalesce(@iso_date(created_date) <= DATE '2026-01-01', false)),
    (4, 'name_not_null', 'warning', 'completeness', full_name_std IS NOT NULL),
    (5, 'name_min_length', 'warning', 'validity', coalesce(length(full_name_std) >= 2, false)),
    (6, 'email_valid', 'warning', 'validity', @is_email(email))
) AS rules(place, rule_name, severity, category, passed)
