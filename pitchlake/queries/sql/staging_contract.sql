WITH counted AS (
    SELECT resource || '_raw' AS table_name, [
        {check_name: 'not_null', target: 'source_file', failures: count(present) - count(source_file)},
        {check_name: 'not_null', target: 'ingestion_timestamp', failures: count(present) - count(ingestion_timestamp)},
        {check_name: 'not_null', target: 'raw_data', failures: count(present) - count(raw_data)},
        {check_name: 'unique', target: 'source_file', failures: count(DISTINCT source_file) FILTER (present > 1)}
    ] AS results
    FROM unnest(['standings', 'matches', 'scorers', 'teams']) AS known(resource)
    LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY resource, source_file) AS present FROM staged_documents) USING (resource)
    GROUP BY resource
)
SELECT table_name, result.check_name, result.target, result.failures, result.failures = 0 AS passed
FROM counted, unnest(results) AS listed(result)
