WITH verdicts AS (
    SELECT * FROM llm_parse_verdicts WHERE parsed
    QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY replied_at DESC, reply_id DESC) = 1
)
SELECT
    p.pair_id,
    match_probability,
    CASE WHEN match_probability >= 0.95 THEN 'auto_merge' WHEN match_probability >= 0.80
        THEN 'review'
        ELSE 'reject' END AS tier,
    coalesce(match_probability BETWEEN 0.3 AND 0.7, false) AS _needs_llm_review,
    llm_match, llm_confidence, llm_reasoning,
    coalesce(llm_match, match_probability >= 0.5, false) AS final_match,
    CASE WHEN llm_confidence >= 0.90 THEN if(llm_match, 'auto_merge', 'reject')
        WHEN llm_confidence >= 0.70 OR llm_match THEN 'review' ELSE tier END AS final_decision
FROM pair_scores p
LEFT JOIN verdicts v ON v.pair_id = p.pair_id AND match_probability BETWEEN 0.3 AND 0.7
