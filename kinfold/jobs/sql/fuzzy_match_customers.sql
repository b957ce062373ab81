WITH candidates AS @neighbors(standardize_customers, full_name_std, 100)
SELECT *, CASE WHEN round(_match_confidence, 6) >= 0.95 THEN 'auto_merge' ELSE 'review' END AS tier
FROM @customer_matches(candidates)
