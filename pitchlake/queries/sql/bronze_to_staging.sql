SELECT target_table, source_file, ingestion_timestamp, md5(raw_data) AS payload_md5, load_action
FROM loaded_documents
