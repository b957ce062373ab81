-- The matches among the surviving customers.
WITH candidates AS @neighbors(surviving_customers, full_name_std, 100)
SELECT * FROM @customer_matches(candidates)
