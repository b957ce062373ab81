-- The last value of each top-level key in each message.
SELECT message_id, source_system, received_at, entry.key AS field_name,
    entry.value ->> '$' AS text, entry.type AS kind
FROM supplier_messages, json_each(document) AS entry
QUALIFY row_number() OVER (PARTITION BY message_id, entry.key ORDER BY entry.id DESC) = 1
