WITH counts AS (
    SELECT
        entity_type,
        count(*) FILTER (is_match = 1 AND match_probability >= 0.5) AS tp,
        count(*) FILTER (is_match = 0 AND match_probability >= 0.5) AS fp,
        count(*) FILTER (is_match = 1 AND match_probability < 0.5) AS fn,
        count(*) FILTER (is_match = 0 AND match_probability < 0.5) AS tn,
        sum(is_match * mean_rank) AS rank_sum
    FROM (
        SELECT *, rank() OVER (PARTITION BY entity_type ORDER BY match_probability)
            + (count(*) OVER (PARTITION BY entity_type, match_probability) - 1) / 2 AS mean_rank
        FROM labelled_scores WHERE match_probability IS NOT NULL
    )
    GROUP BY entity_type
)
SELECT * EXCLUDE (rank_sum),
    round(@ratio(tp, tp + fp), 4) AS precision_score,
    round(@ratio(tp, tp + fn), 4) AS recall_score,
    round(@ratio(2 * tp, 2 * tp + fp + fn), 4) AS f1_score,
    round((rank_sum - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0), 4)
        AS auc_roc
FROM counts
