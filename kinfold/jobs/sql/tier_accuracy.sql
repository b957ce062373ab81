SELECT entity_type, tier, count(*) AS scored_pairs, count(is_match) AS labelled_pairs,
    avg(is_match) AS match_share
FROM pair_scores JOIN llm_adjudicate_pairs USING (pair_id) LEFT JOIN pair_labels USING (pair_id)
GROUP BY ALL
