WITH
    weighted AS (
        SELECT *,
            coalesce(avg((vote = is_match)::INT) OVER (PARTITION BY steward_id), 0.5) AS weight
        FROM steward_votes LEFT JOIN pair_labels USING (pair_id)
    ),
    couples AS (
        SELECT pair_id, avg((a.vote = b.vote)::INT) AS agreement
        FROM steward_votes a JOIN steward_votes b USING (pair_id)
        WHERE a.steward_id < b.steward_id
        GROUP BY pair_id
    )
SELECT pair_id, count(*) AS steward_count, agreement, sum(weight * vote) AS weight_for,
    sum(weight * (1 - vote)) AS weight_against,
    CASE sign(round(weight_for, 6) - round(weight_against, 6))
        WHEN 1 THEN 'match' WHEN -1 THEN 'no_match' ELSE 'tie' END AS consensus
FROM weighted JOIN couples USING (pair_id)
GROUP BY pair_id, agreement
