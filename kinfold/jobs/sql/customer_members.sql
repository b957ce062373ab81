-- The standardized customers with the golden id that customer_links gives them.
SELECT * FROM @clustered(standardize_customers, customer_links)
