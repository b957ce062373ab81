-- Each steward's last vote for (1) or against (0) each pair.
SELECT *, (action = 'approve')::INT AS vote FROM valid_decisions
WHERE action <> 'flag'
QUALIFY
    row_number() OVER (PARTITION BY pair_id, steward_id ORDER BY decided_at DESC, audit_id DESC) = 1
