WITH
    observed AS (
        SELECT feature_name, round(value, 6) AS value,
            scored_at >= TIMESTAMPTZ '2025-10-01 00:00:00+00' AS live
        FROM (
            SELECT * FROM customer_feature_values
            UNION ALL SELECT pair_id, 'match_probability', match_probability FROM customer_pairs
        ) JOIN pair_scores USING (pair_id)
    ),
    gaps AS (
        SELECT *,
            count(value) FILTER (live) OVER so_far
                / nullif(count(value) FILTER (live) OVER whole, 0)
            - count(value) FILTER (NOT live) OVER so_far
                / nullif(count(value) FILTER (NOT live) OVER whole, 0) AS gap
        FROM observed
        WINDOW whole AS (PARTITION BY feature_name),
            so_far AS (PARTITION BY feature_name ORDER BY value)
    )
SELECT feature_name, count(value) FILTER (NOT live) AS baseline_count,
    count(value) FILTER (live) AS live_count, max(abs(gap)) AS ks_distance
FROM gaps
GROUP BY feature_name
