WITH wanted AS (
    SELECT DISTINCT league, season, resource, format('{0}/{1}/{0}_{2}_{1}.json', league, season, resource) AS source_file
    FROM configured_documents, config_seasons
    WHERE season < (SELECT max(season) FROM config_seasons)
), answered AS (
    SELECT wanted.*, count(DISTINCT r.response_id) AS responses,
           last(r.response_id ORDER BY fetched_at, r.response_id) FILTER (status_code = 200 AND is_valid) AS response_id
    FROM wanted
    LEFT JOIN checked_responses r ON topic = 'competitions/' || league || '/' || resource AND year(logical_date) = season
    GROUP BY ALL
)
SELECT answered.*,
       CASE WHEN response_id IS NOT NULL AND raw_data IS NOT NULL THEN 'replaced'
            WHEN response_id IS NOT NULL THEN 'inserted'
            WHEN raw_data IS NOT NULL THEN 'kept'
            WHEN responses > 0 THEN 'failed'
            ELSE 'not_requested' END AS outcome
FROM answered LEFT JOIN staged_documents USING (resource, source_file)
