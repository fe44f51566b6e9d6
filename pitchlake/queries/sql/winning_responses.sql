SELECT *
FROM located_responses
WHERE status_code = 200 AND is_valid AND well_formed
QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY fetched_at DESC, response_id DESC) = 1
