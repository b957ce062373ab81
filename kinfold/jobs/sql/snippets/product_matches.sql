-- The matches between products of a table that agree in a column.
SELECT * FROM (
    SELECT
        a.id AS id_left,
        b.id AS id_right,
        @similarity(a.product_name_std, b.product_name_std) AS sim_product_name_std,
        @similarity(a.sku_std, b.sku_std) AS sim_sku_std,
        (sim_product_name_std + sim_sku_std) / 2 AS _aggregate_similarity
    FROM {0} a JOIN {0} b ON a.{1} = b.{1} AND a.id < b.id
)
WHERE round(_aggregate_similarity, 6) >= 0.90
