SELECT entity_type, count(*) AS total_review_tasks, count(_review_action) AS reviewed_tasks,
    total_review_tasks - reviewed_tasks AS pending_tasks,
    @percent(reviewed_tasks, total_review_tasks) AS completion_rate_pct,
    count(*) FILTER (_review_action = 'approve') AS action_approve,
    count(*) FILTER (_review_action = 'reject') AS action_reject,
    count(*) FILTER (_review_action = 'flag') AS action_flag,
    count(*) FILTER (_review_action = 'split') AS action_split
FROM review_apply_decisions
GROUP BY entity_type
