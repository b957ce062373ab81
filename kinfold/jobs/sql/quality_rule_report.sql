SELECT *, @percent(passed_records, total_records) AS pass_rate_pct
FROM (
    SELECT rule_name, severity, category, count(*) AS total_records,
        count(*) FILTER (passed) AS passed_records, count(*) FILTER (NOT passed) AS failed_records
    FROM customer_rule_results
    GROUP BY ALL
)
