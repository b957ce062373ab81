-- Digits and plus signs, in international form if they are a national number.
[
    CASE
        WHEN kept LIKE '+%' THEN kept
        WHEN length(kept) = 10 THEN '+1' || kept
        WHEN length(kept) = 11 AND kept LIKE '1%' THEN '+' || kept
        ELSE nullif(kept, '')
    END
    FOR kept IN [regexp_replace({0}, '[^0-9+]', '', 'g')]
][1]
