WITH
    members AS @clustered(standardize_customers, fuzzy_match_customers),
    truth AS (
        SELECT least(a.id, b.id) AS id_left, greatest(a.id, b.id) AS id_right,
            a.golden_id = b.golden_id AS together, max(is_match) = 1 AS is_match
        FROM labelled_scores p
        JOIN members a ON a.id = p.id_left JOIN members b ON b.id = p.id_right
        WHERE entity_type = 'customer' AND a.id <> b.id
        GROUP BY ALL
    )
SELECT joined_by, count(*) FILTER (joined AND is_match) AS tp,
    count(*) FILTER (joined AND NOT is_match) AS fp,
    count(*) FILTER (NOT joined AND is_match) AS fn,
    @ratio(tp, tp + fp) AS precision_score, @ratio(tp, tp + fn) AS recall_score
FROM (
    SELECT is_match, unnest(['links', 'clusters']) AS joined_by,
        unnest([tier IS NOT NULL, together]) AS joined
    FROM truth LEFT JOIN fuzzy_match_customers USING (id_left, id_right)
)
GROUP BY joined_by
