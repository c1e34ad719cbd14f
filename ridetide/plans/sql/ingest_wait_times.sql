SELECT * EXCLUDE (document_id, landed_at, entry_position, entry) FROM {{document_attractions}}
