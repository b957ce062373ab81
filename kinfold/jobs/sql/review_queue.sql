WITH wealthy AS (SELECT id FROM standardize_customers WHERE annual_revenue > 1000000)
SELECT pair_id, row_number() OVER (ORDER BY priority DESC, pair_id)::INT AS queue_position,
    entity_type,
    id_left, id_right, match_probability, priority AS _review_priority, 'pending' AS _review_status
FROM (
    SELECT *, round(uncertainty + CASE
        WHEN entity_type = 'supplier' THEN 0.1
        WHEN entity_type = 'customer' AND (id_left IN (FROM wealthy) OR id_right IN (FROM wealthy))
            THEN 0.2
        ELSE 0 END, 6) AS priority
    FROM uncertain_pairs
)
QUALIFY queue_position <= 500
