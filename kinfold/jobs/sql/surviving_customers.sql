-- The promoted customers that are no exact duplicate of another.
SELECT * FROM promoted_customers ANTI JOIN @customer_duplicates(promoted_customers) USING (id)
