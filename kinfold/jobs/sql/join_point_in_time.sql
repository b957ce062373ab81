SELECT row_no, id, c.duns_number, landed_at, effective_date, revenue, employee_count,
    industry_segment
FROM company_raw c
LEFT JOIN firmographics_history h
    ON h.duns_number = c.duns_number AND effective_date <= landed_at
        AND coalesce(end_date > landed_at, true)
