SELECT duns_number, updated_at AS effective_date,
    lead(updated_at) OVER (PARTITION BY duns_number ORDER BY updated_at) AS end_date,
    end_date IS NULL AS is_current, report_id, revenue, employee_count, industry_segment
FROM (
    SELECT * FROM firmographics
    WHERE duns_number IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY duns_number, updated_at ORDER BY received_at DESC, report_id DESC) = 1
)
