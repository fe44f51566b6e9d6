SELECT *
FROM loadable_deliveries
QUALIFY object_id = max(object_id) OVER (PARTITION BY resource, source_file)
