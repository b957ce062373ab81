SELECT pair_id, match_probability, coalesce(conflicts, 0)::INT AS conflict_count,
    greatest((epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(scored_at)) / 3.6e9, 0)
        AS hours_in_queue,
    0.3 + 0.3 * uncertainty + 0.2 * conflict_count / 10 + 0.2
        * least(hours_in_queue / 72, 1) AS priority
FROM uncertain_pairs
SEMI JOIN customer_pairs USING (pair_id)
ANTI JOIN valid_decisions USING (pair_id)
LEFT JOIN (SELECT pair_id, count(*) AS conflicts FROM review_differences
    GROUP BY ALL) USING (pair_id)
