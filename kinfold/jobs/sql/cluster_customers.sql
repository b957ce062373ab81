SELECT id, golden_id AS _cluster_id, count(*) OVER (PARTITION BY golden_id) AS cluster_size
FROM customer_members
