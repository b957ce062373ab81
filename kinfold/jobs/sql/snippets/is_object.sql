-- Whether the text is one JSON object under the strict grammar, which allows no trailing comma.
coalesce(
    json_valid({0})
    AND regexp_matches({0}, '^\s*\{{')
    AND NOT regexp_matches(regexp_replace({0}, '"([^"\\]|\\.)*"', '""', 'g'),
        '(?i),\s*[]}}]|nan|inf'),
    false
)
