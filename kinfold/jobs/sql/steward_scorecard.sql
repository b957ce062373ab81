WITH peers AS (
    SELECT a.steward_id, avg((a.vote = b.vote)::INT) AS peer_agreement
    FROM steward_votes a JOIN steward_votes b USING (pair_id)
    WHERE a.steward_id <> b.steward_id
    GROUP BY ALL
)
SELECT steward_id, count(*) AS votes,
    avg((epoch_us(decided_at) - epoch_us(assigned_at)) / 1e6) AS mean_seconds_to_decide,
    count(is_match) AS labelled_votes, avg((vote = is_match)::INT) AS accuracy, peer_agreement
FROM steward_votes LEFT JOIN pair_labels USING (pair_id) LEFT JOIN peers USING (steward_id)
GROUP BY ALL
