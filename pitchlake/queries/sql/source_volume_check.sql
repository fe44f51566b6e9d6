WITH volumes AS (
    SELECT resource, source_file, object_id, len(CASE resource
        WHEN 'standings' THEN json_extract(raw_data, '$.standings[*].table[*]')
        WHEN 'matches' THEN json_extract(raw_data, '$.matches[*]')
        WHEN 'scorers' THEN json_extract(raw_data, '$.scorers[*]')
        ELSE json_extract(raw_data, '$.teams[*]') END) AS volume
    FROM (SELECT * FROM last_deliveries UNION ALL BY NAME SELECT * FROM staged_documents)
)
SELECT resource, source_file, incoming.object_id, incoming.volume AS incoming_volume, staged.volume AS staged_volume,
       CASE WHEN staged.volume IS NULL THEN 'new'
            WHEN incoming.volume = staged.volume THEN 'same'
            WHEN incoming.volume = 0 THEN 'emptied'
            WHEN incoming.volume < staged.volume THEN 'shrunk'
            ELSE 'grown' END AS verdict
FROM (SELECT * FROM volumes WHERE object_id IS NOT NULL) incoming
LEFT JOIN (SELECT * FROM volumes WHERE object_id IS NULL) staged USING (resource, source_file)
