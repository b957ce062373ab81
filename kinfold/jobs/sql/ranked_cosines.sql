-- For each new company, the twenty most similar earlier ones.
SELECT q.id AS query_id, k.id, list_cosine_similarity(q.vector, k.vector) AS score,
    row_number() OVER (PARTITION BY q.id ORDER BY round(score, 6) DESC, k.id)::INT AS place
FROM usable_vectors q JOIN usable_vectors k ON q.is_new AND NOT k.is_new
QUALIFY place <= 20
