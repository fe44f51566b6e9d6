-- Every loadable version of every document. The staged ones have no object id.
SELECT resource, source_file, NULL::BIGINT AS object_id, ingestion_timestamp AS seen_at, raw_data FROM staged_documents
UNION ALL
SELECT resource, source_file, object_id, landed_at, raw_data FROM loadable_deliveries
