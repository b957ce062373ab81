SELECT id, field_name, golden_id, source_system, value AS source_value,
    first(value) OVER (field ORDER BY place) AS selected_value, strategy,
    coalesce(value = selected_value, false) AS is_selected,
    count(DISTINCT value) OVER field > 1 AS has_conflict
FROM customer_offers
WINDOW field AS (PARTITION BY golden_id, field_name)
