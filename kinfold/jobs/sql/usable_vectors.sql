-- The company vectors that are neither null nor all zero.
SELECT id, embedding::DOUBLE[] AS vector,
    embedded_at >= TIMESTAMPTZ '2025-12-01 00:00:00+00' AS is_new
FROM company_vectors
WHERE list_max(embedding) <> 0 OR list_min(embedding) <> 0
