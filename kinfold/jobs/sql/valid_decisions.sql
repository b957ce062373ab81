-- Each distinct decision with a known action.
SELECT DISTINCT * FROM steward_decisions WHERE action IN ('approve', 'reject', 'flag', 'split')
