WITH
    ruled AS (
        SELECT id_left, id_right, coalesce(action, 'flag') AS action, final_match
        FROM customer_pairs JOIN llm_adjudicate_pairs USING (pair_id)
        LEFT JOIN rulings USING (pair_id)
        WHERE id_left <> id_right
    ),
    links AS (SELECT * FROM ruled WHERE action = 'approve' OR action = 'flag' AND final_match),
    members AS @clustered(standardize_customers, links),
    refused AS (
        SELECT a.golden_id, count(*) AS pairs
        FROM ruled JOIN members a ON a.id = id_left JOIN members b ON b.id = id_right
        WHERE action IN ('reject', 'split') AND a.golden_id = b.golden_id
        GROUP BY ALL
    )
SELECT id, golden_id AS _cluster_id, count(*) OVER (PARTITION BY golden_id) AS cluster_size,
    coalesce(pairs, 0) AS refused_inside
FROM members LEFT JOIN refused USING (golden_id)
