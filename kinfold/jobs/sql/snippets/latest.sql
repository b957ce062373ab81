-- Aggregate: the most recently updated value, then that of the least id.
first({0} ORDER BY updated_at DESC NULLS LAST, id) FILTER ({0} IS NOT NULL)
