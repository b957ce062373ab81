SELECT
    pair_id, id_left, id_right,
    unnest(@text_features(name, product_name_std)),
    coalesce(a.sku_std = b.sku_std, false)::DOUBLE AS sku_exact_match,
    coalesce(a.price = b.price, false)::DOUBLE AS price_exact_match,
    abs(a.price - b.price) AS price_abs_diff,
    price_abs_diff / greatest(abs(a.price), abs(b.price), 1) AS price_rel_diff
FROM pair_scores JOIN standardize_products a ON a.id = id_left
JOIN standardize_products b ON b.id = id_right
WHERE entity_type = 'product'
