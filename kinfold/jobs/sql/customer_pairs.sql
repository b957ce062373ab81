-- The scored customer pairs with their two standardized records, a and b.
SELECT p.*, a, b
FROM pair_scores p
JOIN standardize_customers a ON a.id = id_left JOIN standardize_customers b ON b.id = id_right
WHERE entity_type = 'customer'
