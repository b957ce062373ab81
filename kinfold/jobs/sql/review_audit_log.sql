SELECT audit_id, pair_id, id_left, id_right, steward_id, action, notes, decided_at,
    match_probability,
    floor((epoch_us(decided_at) - epoch_us(assigned_at)) / 1e6)::BIGINT AS time_to_decision_seconds
FROM valid_decisions LEFT JOIN pair_scores USING (pair_id)
