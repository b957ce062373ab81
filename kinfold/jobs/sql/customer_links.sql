-- The accepted outside scores between two different, known customers.
SELECT id_left, id_right, match_probability FROM customer_pairs
WHERE match_probability >= 0.5 AND id_left <> id_right
