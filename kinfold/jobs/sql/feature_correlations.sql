SELECT a.feature_name AS feature_a, b.feature_name AS feature_b,
    count(a.value + b.value) AS pair_count,
    nullif(corr(a.value, b.value), 'NaN') AS correlation
FROM customer_feature_values a JOIN customer_feature_values b USING (pair_id)
GROUP BY ALL
