-- The five features, under a prefix, of a text column of records a and b.
[
    {{
        '{0}_exact_match': (t.x = t.y)::DOUBLE,
        '{0}_levenshtein_sim': @similarity(t.x, t.y),
        '{0}_shared_prefix_len': @shared_prefix(t.x, t.y)::DOUBLE,
        '{0}_length_diff': abs(length(t.x) - length(t.y))::DOUBLE,
        '{0}_word_count_diff': abs(len(string_split(t.x, ' '))
            - len(string_split(t.y, ' ')))::DOUBLE
    }}
    FOR t IN [{{'x': coalesce(a.{1}, ''), 'y': coalesce(b.{1}, '')}}]
][1]
