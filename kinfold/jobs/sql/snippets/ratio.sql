-- 0 if the denominator is 0.
coalesce(({0}) / nullif({1}, 0), 0)
