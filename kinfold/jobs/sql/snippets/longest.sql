-- Aggregate: the longest value, then that of the least id.
first({0} ORDER BY length({0}) DESC, id) FILTER ({0} IS NOT NULL)
