-- One row per business value of a raw table.
SELECT '{0}' AS table_name, column_name, value
FROM (SELECT COLUMNS(* EXCLUDE (row_no, source_system, batch_id, landed_at))::VARCHAR FROM {0})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
