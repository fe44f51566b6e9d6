SELECT DISTINCT object_id, source_file, resource, landed_at, raw_data
FROM checked_deliveries
WHERE is_valid AND is_known AND source_file IS NOT NULL AND landed_at IS NOT NULL
