SELECT *, @ratio(tp, tp + fp) AS precision_score, @ratio(tp, tp + fn) AS recall_score
FROM (
    SELECT entity_type, pct::INT AS threshold_pct,
        count(*) FILTER (is_match = 1 AND match_probability >= pct / 100) AS tp,
        count(*) FILTER (is_match = 0 AND match_probability >= pct / 100) AS fp,
        count(*) FILTER (is_match = 1 AND match_probability < pct / 100) AS fn
    FROM labelled_scores, range(101) AS thresholds(pct)
    WHERE match_probability IS NOT NULL
    GROUP BY ALL
)
