WITH
    contacts AS @current(company_raw),
    lifted AS (
        SELECT query_id, hit.id, score AS vector_score, least(
            score + if(q.contact_phone = k.contact_phone AND @trim(q.contact_phone) IS NOT NULL,
                0.1, 0)
                + if(q.contact_email = k.contact_email AND @trim(q.contact_email) IS NOT NULL, 0.2,
                    0),
            1
        ) AS hybrid_score
        FROM ranked_cosines hit LEFT JOIN contacts q ON q.id = query_id
        LEFT JOIN contacts k ON k.id = hit.id
        WHERE round(score, 6) >= 0.70
    )
SELECT query_id, id,
    row_number() OVER (PARTITION BY query_id ORDER BY round(hybrid_score, 6) DESC, id)::INT
        AS result_rank,
    vector_score, hybrid_score
FROM lifted
QUALIFY result_rank <= 10
