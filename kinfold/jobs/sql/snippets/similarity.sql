-- 1 - edit distance / longer length, and 0 with a null.
coalesce(1 - @edits({0}, {1}) / greatest(length({0}), length({1}), 1), 0)
