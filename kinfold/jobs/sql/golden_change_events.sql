WITH
    earlier AS (
        SELECT m.golden_id AS old_entity_id, count(DISTINCT r.golden_id) AS heirs,
            @longest(full_name_std) AS old_name, @latest(email_std) AS old_email,
                @latest(phone_std) AS old_phone
        FROM members_before_december m JOIN resolve_incremental r USING (id)
        GROUP BY m.golden_id
    ),
    later AS (
        SELECT golden_id AS entity_id, count(DISTINCT previous_golden_id) AS parent_count,
            min(previous_golden_id) AS old_entity_id,
            @longest(full_name_std) AS new_name, @latest(email_std) AS new_email,
                @latest(phone_std) AS new_phone
        FROM resolve_incremental JOIN standardize_customers USING (id)
        GROUP BY golden_id
    )
SELECT entity_id,
    CASE WHEN parent_count = 0 THEN 'created' WHEN parent_count > 1 THEN 'merged' WHEN heirs > 1
        THEN 'split'
        WHEN [entity_id, new_name, new_email, new_phone]
            IS DISTINCT FROM [old_entity_id, old_name, old_email, old_phone]
                THEN 'updated' END AS change_type,
    parent_count, old_entity_id, old_name, old_email, old_phone, new_name, new_email, new_phone
FROM later LEFT JOIN earlier USING (old_entity_id)
WHERE change_type IS NOT NULL
