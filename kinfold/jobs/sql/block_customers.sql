WITH named AS (
    SELECT id, upper(full_name_std) AS name, row_number() OVER (ORDER BY full_name_std, id) AS place
    FROM standardize_customers WHERE full_name_std IS NOT NULL
)
SELECT 'standard' AS strategy, id, md5(address_zip5 || '|' || address_state) AS _block_key
FROM standardize_customers WHERE _block_key IS NOT NULL
UNION SELECT 'sorted_neighborhood', id,
    unnest([place // 100, greatest(place - 50, 0) // 100])::VARCHAR FROM named
UNION SELECT 'canopy', id, unnest([left(name, 3), left(name, 5)]) FROM named
