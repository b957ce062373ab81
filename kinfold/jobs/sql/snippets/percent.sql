-- Rounded half up to two places, in whole numbers until the last step.
coalesce((20000 * ({0})::HUGEINT + sign({0}) * ({1})) // nullif(2 * ({1}), 0) / 100, 0)
