WITH
    blocks AS (SELECT strategy, count(*) AS size FROM block_customers
        GROUP BY strategy, _block_key),
    records AS (SELECT strategy, count(DISTINCT id) AS total_records FROM block_customers
        GROUP BY ALL)
SELECT *, @percent(original_comparisons - blocked_comparisons, original_comparisons)
    AS reduction_ratio_pct
FROM (
    SELECT strategy, total_records, count(*) AS num_blocks, min(size) AS min_block_size,
        max(size) AS max_block_size,
            (200 * sum(size) + count(*)) // (2 * count(*)) / 100 AS avg_block_size,
        total_records * (total_records - 1) // 2 AS original_comparisons,
        sum(size * (size - 1) // 2)::BIGINT AS blocked_comparisons
    FROM blocks JOIN records USING (strategy)
    GROUP BY strategy, total_records
)
