-- Trimmed, with each inner run of white space as one space; null if nothing is left.
nullif(trim(regexp_replace({0}, '[[:space:]]+', ' ', 'g'), ' '), '')
