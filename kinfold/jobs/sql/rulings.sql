-- Each pair's last valid decision.
SELECT * FROM valid_decisions
QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY decided_at DESC, audit_id DESC) = 1
