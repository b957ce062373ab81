-- Records with the id that is kept among those equal in both columns.
SELECT *, CASE WHEN coalesce({1}, {2}) IS NULL THEN id
    ELSE first(id) OVER (PARTITION BY {1}, {2} ORDER BY _quality_score DESC, id) END AS kept_id
FROM {0}
