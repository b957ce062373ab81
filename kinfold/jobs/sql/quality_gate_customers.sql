SELECT
    row_no,
    id,
    avg(passed::INT) AS _quality_score,
    coalesce(string_agg(rule_name, ',' ORDER BY place) FILTER (NOT passed AND severity = 'error'),
        '')
        AS _quality_errors,
    coalesce(string_agg(rule_name, ',' ORDER BY place) FILTER (NOT passed AND severity = 'warning'),
        '')
        AS _quality_warnings,
    bool_and(passed OR severity = 'warning') AS _quality_passed
FROM customer_rule_results
GROUP BY row_no, id
