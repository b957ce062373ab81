-- The records of the first table, each with the least id that the second table's links lead to.
WITH RECURSIVE
    edges AS (SELECT id_left AS a, id_right AS b FROM {1} UNION SELECT id_right, id_left FROM {1}),
    reach(id, root) AS (
        SELECT id, id FROM {0}
        UNION
        SELECT b, root FROM reach JOIN edges ON a = id WHERE root < b
    )
SELECT * FROM {0} JOIN (SELECT id, min(root) AS golden_id FROM reach GROUP BY id) USING (id)
