SELECT object_id, source_file, resource, CASE WHEN is_known THEN resource || '_raw' END AS target_table
FROM checked_deliveries
