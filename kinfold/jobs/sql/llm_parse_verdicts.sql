SELECT
    reply_id,
    pair_id,
    replied_at,
    document IS NOT NULL AS parsed,
    CASE WHEN parsed THEN coalesce((document -> 'match')::VARCHAR = 'true'
        AND json_type(document, '$.match') = 'BOOLEAN', false) END AS llm_match,
    CASE WHEN json_type(document, '$.confidence') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN (document ->> 'confidence')::DOUBLE WHEN parsed THEN 0.5 END AS llm_confidence,
    CASE WHEN json_type(document, '$.reasoning') = 'VARCHAR' THEN document ->> 'reasoning'
        WHEN parsed THEN '' END AS llm_reasoning
FROM (
    SELECT DISTINCT *, regexp_extract(response, '(?s)\{.*\}') AS braces,
        CASE WHEN @is_object(braces) THEN braces END AS document
    FROM llm_replies
)
