-- Every raw product row in canonical form.
SELECT
    id,
    row_no,
    upper(@tidy(product_name)) AS product_name_std,
    upper(@trim(sku)) AS sku_std,
    upper(@tidy(manufacturer)) AS manufacturer_std,
    category, price, cost, updated_at
FROM product_raw
