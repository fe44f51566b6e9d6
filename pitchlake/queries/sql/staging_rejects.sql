SELECT DISTINCT object_id, reason, source_file, resource
FROM checked_deliveries, unnest([
    CASE WHEN source_file IS NULL THEN 'null_source_file' END,
    CASE WHEN landed_at IS NULL THEN 'null_landed_at' END,
    CASE WHEN NOT is_known THEN 'unknown_resource' END,
    CASE WHEN raw_data IS NULL THEN 'null_raw_data' WHEN NOT is_valid THEN 'invalid_json' END
]) AS faults(reason)
WHERE reason IS NOT NULL
