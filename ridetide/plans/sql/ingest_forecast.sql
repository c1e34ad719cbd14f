SELECT * EXCLUDE (written_time) FROM {{document_forecasts}}
