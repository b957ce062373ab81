WITH summaries AS (
    SELECT
        table_name,
        max(total_count) AS total_rows,
        [
            count(*) FILTER (role IN ('email', 'phone', 'first_name', 'last_name', 'full_name'))
                / 7,
            count(*) FILTER (role IN ('product_name', 'sku', 'price')) * 9 / 30,
            count(*) FILTER (role IN ('company_name', 'company_id', 'industry_code', 'tax_id')) * 9
                / 40,
            count(*) FILTER (role IN ('company_name', 'email', 'phone')) * 7 / 30
        ] AS scores,
        string_agg(column_name, ',' ORDER BY column_name)
            FILTER (role IN ('email', 'tax_id', 'sku', 'company_id')) AS dedup_keys,
        count(*) FILTER (role = 'id' AND distinct_ratio > 0.99) > 0 AS has_unique_id,
        avg(null_ratio) AS missing
    FROM profile_columns JOIN profile_roles USING (table_name, column_name)
    GROUP BY table_name
)
SELECT
    table_name,
    total_rows,
    ['customer', 'product', 'company', 'supplier'][list_position(scores, list_max(scores))]
        AS entity_type,
    list_max(scores) AS confidence,
    dedup_keys,
    CASE WHEN total_rows < 10000 THEN 'standard'
        ELSE 'sorted_neighborhood' END AS blocking_strategy,
    CASE WHEN total_rows >= 100000 THEN 500 WHEN total_rows >= 10000 THEN 100 END AS window_size,
    CASE WHEN total_rows < 1000000 AND has_unique_id THEN 'composite'
        ELSE 'standard' END AS dedup_strategy,
    CASE WHEN missing < 0.05 THEN 0.90 WHEN missing < 0.15 THEN 0.85
        ELSE 0.80 END::DOUBLE AS fuzzy_threshold
FROM summaries
