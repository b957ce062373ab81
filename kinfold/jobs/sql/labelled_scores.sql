-- The scored pairs that have a decided label.
SELECT pair_scores.*, is_match FROM pair_scores JOIN pair_labels USING (pair_id)
WHERE is_match IS NOT NULL
