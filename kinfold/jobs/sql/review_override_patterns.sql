SELECT row_number() OVER (ORDER BY count(*) DESC, field_name NULLS LAST)::INT AS override_rank,
    field_name, count(*) AS override_count
FROM valid_decisions
WHERE action = 'split'
GROUP BY field_name
