WITH
    totals AS (
        SELECT count(DISTINCT _cluster_id) AS golden_records, count(*) AS source_entities,
            coalesce(max(cluster_size), 0) AS largest_cluster
        FROM cluster_customers
    ),
    fields AS (SELECT count(DISTINCT value) AS held FROM customer_offers
        GROUP BY golden_id, field_name)
SELECT *, @percent(source_entities - golden_records, source_entities) AS compression_ratio_pct,
    (SELECT coalesce(avg((held > 0)::INT), 0) FROM fields) AS completeness,
    (SELECT coalesce(avg((held > 1)::INT), 0) FROM fields) AS conflict_rate
FROM totals
