-- Each id's current row in a table of deliveries.
SELECT * FROM {0}
WHERE @trim(id) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, row_no DESC) = 1
