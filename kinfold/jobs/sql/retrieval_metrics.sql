WITH
    links AS (
        SELECT DISTINCT unnest([a.id, b.id]) AS id_left, unnest([b.id, a.id]) AS id_right
        FROM labelled_scores p
        JOIN usable_vectors a ON a.id = p.id_left JOIN usable_vectors b ON b.id = p.id_right
        WHERE entity_type = 'company' AND is_match = 1 AND a.id <> b.id
    ),
    cutoffs AS (SELECT unnest([1, 5, 10]) AS k),
    queries AS (
        SELECT k, id_left, count(*) AS links, count(*) FILTER (neighbor_rank <= k) AS found,
            coalesce(1 / min(neighbor_rank) FILTER (neighbor_rank <= k), 0) AS reciprocal
        FROM links LEFT JOIN knn_exact USING (id_left, id_right), cutoffs
        GROUP BY ALL
    )
SELECT k, count(id_left) AS query_count, coalesce(sum(links), 0)::BIGINT AS true_links,
    coalesce(sum(found), 0)::BIGINT AS found_links, @ratio(found_links, true_links) AS recall_at_k,
    coalesce(avg(reciprocal), 0) AS mean_reciprocal_rank
FROM cutoffs LEFT JOIN queries USING (k)
GROUP BY k
