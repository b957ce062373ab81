WITH candidates AS @same_area(standardize_customers)
SELECT * FROM @customer_matches(candidates)
