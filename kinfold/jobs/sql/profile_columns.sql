SELECT
    table_name,
    column_name,
    count(*) AS total_count,
    count(*) - count(value) AS null_count,
    null_count / total_count AS null_ratio,
    count(DISTINCT value) + sign(null_count) AS distinct_count,
    distinct_count / total_count AS distinct_ratio,
    avg(coalesce(length(value), 0)) FILTER (is_text) AS avg_length,
    (max(coalesce(length(value), 0)) FILTER (is_text))::INT AS max_length,
    CASE WHEN is_text
        THEN coalesce(array_to_string(min(DISTINCT value, 5), '|'), '') END AS sample_values,
    min(try_cast(value AS DOUBLE)) FILTER (is_number) AS min_value,
    max(try_cast(value AS DOUBLE)) FILTER (is_number) AS max_value,
    distinct_ratio > 0.95 AND null_ratio < 0.05 AS is_key_candidate
FROM raw_cells
GROUP BY table_name, column_name, is_text
