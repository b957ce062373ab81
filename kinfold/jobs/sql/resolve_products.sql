WITH
    promoted AS (
        SELECT product_rows.* FROM product_rows JOIN product_raw USING (row_no)
        WHERE product_name IS NOT NULL
            AND (created_date IS NULL OR @iso_date(created_date) <= DATE '2026-01-01')
    ),
    survivors AS (
        SELECT * FROM @current(promoted)
        QUALIFY sku_std IS NULL OR id = min(id) OVER (PARTITION BY sku_std, manufacturer_std)
    ),
    links AS @product_matches(survivors, manufacturer_std)
SELECT
    golden_id,
    @longest(product_name_std) AS product_name_std,
    @latest(sku_std) AS sku_std,
    @commonest(manufacturer_std) AS manufacturer_std,
    @commonest(category) AS category,
    @latest(price) AS price,
    count(*) AS _source_record_count
FROM @clustered(survivors, links)
GROUP BY golden_id
