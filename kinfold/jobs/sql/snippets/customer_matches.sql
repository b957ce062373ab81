-- The matches in a table of customers a and b.
SELECT * FROM (
    SELECT
        least(a.id, b.id) AS id_left,
        greatest(a.id, b.id) AS id_right,
        @similarity(a.full_name_std, b.full_name_std) AS sim_full_name_std,
        @similarity(a.email_std, b.email_std) AS sim_email_std,
        @similarity(a.phone_std, b.phone_std) AS sim_phone_std,
        (sim_full_name_std + sim_email_std + sim_phone_std) / 3 AS _aggregate_similarity,
        0.4 * sim_full_name_std + 0.35 * sim_email_std + 0.25 * sim_phone_std AS _match_confidence
    FROM {0}
)
WHERE round(_aggregate_similarity, 6) >= 0.85
