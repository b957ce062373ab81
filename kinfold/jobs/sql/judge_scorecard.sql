SELECT
    model_name,
    count(*) AS replies,
    avg(parsed::INT) AS parse_rate,
    count(*) FILTER (llm_confidence >= 0.90) / replies AS sure_rate,
    count(llm_match::INT = is_match) AS labelled_verdicts,
    avg((llm_match::INT = is_match)::INT) AS accuracy,
    replies * (400 * 5 + 100 * 15) / 1e6 AS estimated_cost_usd
FROM llm_parse_verdicts
JOIN (SELECT DISTINCT reply_id, model_name FROM llm_replies) USING (reply_id)
LEFT JOIN pair_labels USING (pair_id)
GROUP BY model_name
