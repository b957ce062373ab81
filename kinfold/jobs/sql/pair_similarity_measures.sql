WITH named AS (
    SELECT *, coalesce(a.full_name_std, '') AS x, coalesce(b.full_name_std, '') AS y,
        array_to_string(list_distinct(string_split(x || y, '')), '') AS used,
        array_to_string([chr(n::INT) FOR n IN range(1, 128)], '') AS single_bytes,
        translate(x, used, single_bytes) AS ascii_x, translate(y, used, single_bytes) AS ascii_y
    FROM customer_pairs
)
SELECT
    pair_id,
    @edits(x, y)::INT AS levenshtein_distance,
    CASE WHEN x = '' OR y = '' THEN 0
        WHEN round(jaro_similarity(ascii_x, ascii_y), 6) > 0.7
            THEN jaro_winkler_similarity(ascii_x, ascii_y)
        ELSE jaro_similarity(ascii_x, ascii_y) END AS jaro_winkler_sim,
    coalesce(@soundex(x) = @soundex(y), false)::INT AS soundex_match,
    coalesce(
        len(list_intersect(string_split(a.address_street, ' '),
            string_split(b.address_street, ' ')))
            / len(list_distinct(string_split(a.address_street || ' ' || b.address_street, ' '))),
        0
    ) AS address_jaccard,
    2 * 6371 * asin(sqrt(
        sin(radians(p.latitude - q.latitude) / 2) ** 2
        + cos(radians(p.latitude)) * cos(radians(q.latitude))
            * sin(radians(p.longitude - q.longitude) / 2) ** 2
    )) AS geo_distance_km
FROM named
LEFT JOIN postal_codes p ON p.zip_code = a.address_zip5
LEFT JOIN postal_codes q ON q.zip_code = b.address_zip5
