-- Staging after the landed documents have been upserted.
SELECT resource || '_raw' AS target_table, source_file, object_id,
       coalesce(landed_at, ingestion_timestamp) AS ingestion_timestamp,
       coalesce(d.raw_data, s.raw_data) AS raw_data,
       CASE WHEN object_id IS NULL THEN 'kept' WHEN s.raw_data IS NULL THEN 'inserted' ELSE 'updated' END AS load_action
FROM staged_documents s FULL JOIN last_deliveries d USING (resource, source_file)
