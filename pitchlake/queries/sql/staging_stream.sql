SELECT target_table, source_file, object_id, ingestion_timestamp, md5(raw_data) AS payload_md5
FROM loaded_documents
