WITH expected AS (
    SELECT league, resource, newest, format('{0}/{1}/{0}_{2}_{1}.json', league, year(newest AT TIME ZONE 'UTC'), resource) AS source_file
    FROM configured_documents, (SELECT max(ingestion_timestamp) AS newest FROM staged_documents)
    WHERE newest IS NOT NULL
)
SELECT league, resource, source_file, ingestion_timestamp,
       (epoch_us(newest) - epoch_us(ingestion_timestamp)) // 3600000000 AS age_hours,
       CASE WHEN age_hours IS NULL THEN 'missing' WHEN age_hours < 24 THEN 'fresh' ELSE 'stale' END AS state
FROM expected LEFT JOIN staged_documents USING (resource, source_file)
