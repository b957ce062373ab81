SELECT pair_id, entity_type, id_left, id_right,
    if(action IS NULL, 'pending', 'reviewed') AS _review_status,
    action AS _review_action, steward_id AS _reviewed_by, decided_at AS _reviewed_at,
        notes AS _review_notes,
    CASE WHEN action = 'approve' THEN 1 WHEN action IN ('reject', 'split') THEN 0 END AS is_match
FROM uncertain_pairs LEFT JOIN rulings USING (pair_id)
