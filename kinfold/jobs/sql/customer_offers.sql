-- One row per customer and attribute, numbered within the cluster so that the winner is 1.
WITH offers AS (
    SELECT *,
        CASE WHEN field_name IN ('full_name_std', 'address_street') THEN 'longest'
            WHEN field_name IN ('email_std', 'phone_std') THEN 'most_recent'
                ELSE 'most_frequent' END AS strategy,
        count(*) OVER (PARTITION BY golden_id, field_name, value) AS holders
    FROM customer_members UNPIVOT INCLUDE NULLS (value
        FOR field_name IN (COLUMNS('_std$|^address_')))
)
SELECT *, row_number() OVER (
    PARTITION BY golden_id, field_name
    ORDER BY value IS NULL,
        if(strategy = 'longest', length(value), NULL) DESC,
        if(strategy = 'most_recent', updated_at, NULL) DESC NULLS LAST,
        if(strategy = 'most_frequent', holders, NULL) DESC,
        if(strategy = 'most_frequent', value, NULL),
        id
) AS place
FROM offers
