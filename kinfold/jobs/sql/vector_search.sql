SELECT query_id, id, place AS result_rank, score AS search_score
FROM ranked_cosines
WHERE place <= 10 AND round(score, 6) >= 0
