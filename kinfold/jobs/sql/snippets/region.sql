-- Trimmed, and in upper case if two characters long.
CASE WHEN length(@trim({0})) = 2 THEN upper(@trim({0})) ELSE @trim({0}) END
