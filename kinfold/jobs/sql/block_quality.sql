WITH
    passes AS (SELECT unnest(['zip', 'prefix', 'soundex', 'any']) AS blocking_pass),
    candidates AS (
        SELECT blocking_pass, id_left, id_right FROM block_multipass_pairs, passes
        WHERE CASE blocking_pass
            WHEN 'zip' THEN by_zip WHEN 'prefix' THEN by_prefix WHEN 'soundex' THEN by_soundex
                ELSE true END
    ),
    truth AS (
        SELECT least(a.id, b.id) AS id_left, greatest(a.id, b.id) AS id_right,
            max(is_match) AS is_match
        FROM labelled_scores p
        JOIN standardize_companies a ON a.id = p.id_left
        JOIN standardize_companies b ON b.id = p.id_right
        WHERE entity_type = 'company' AND a.id <> b.id
        GROUP BY ALL
    )
SELECT *, @ratio(matches_found, true_matches) AS blocking_recall,
    @ratio(matches_found, labelled_candidates) AS blocking_precision
FROM (
    SELECT blocking_pass, count(id_left) AS candidate_pairs,
        (SELECT count(*) FROM truth WHERE is_match = 1) AS true_matches,
        count(*) FILTER (is_match = 1) AS matches_found, count(is_match) AS labelled_candidates
    FROM passes LEFT JOIN candidates USING (blocking_pass) LEFT JOIN truth USING (id_left, id_right)
    GROUP BY blocking_pass
)
