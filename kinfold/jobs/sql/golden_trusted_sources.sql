SELECT
    golden_id,
    first(full_name_std ORDER BY trust, updated_at DESC NULLS LAST, id)
        FILTER (full_name_std IS NOT NULL) AS full_name_std,
    first(phone_std ORDER BY updated_at DESC NULLS LAST, trust, id)
        FILTER (phone_std IS NOT NULL) AS phone_std,
    first(email_std ORDER BY holders DESC, updated_at DESC NULLS LAST, id)
        FILTER (email_std IS NOT NULL) AS email_std,
    coalesce(@longest(full_street), 'UNKNOWN') AS address_street,
    @latest(recent_revenue) AS annual_revenue,
    min(@iso_date(created_date)) AS first_created
FROM (
    SELECT *,
        coalesce(list_position(['crm', 'erp', 'support_system'], source_system), 4) AS trust,
        count(*) OVER (PARTITION BY golden_id, email_std) AS holders,
        if(length(address_street) >= 10, address_street, NULL) AS full_street,
        if(updated_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00', annual_revenue, NULL)
            AS recent_revenue
    FROM customer_members
)
GROUP BY golden_id
