SELECT *, 'bronze' AS bucket, year(logical_date)::INT AS season,
       string_split(topic, '/') AS parts,
       len(parts) = 3 AND NOT list_contains(parts, '') AS well_formed,
       CASE WHEN well_formed THEN parts[2] END AS league,
       CASE WHEN well_formed THEN parts[3] END AS resource,
       format('{0}/{1}/{0}_{2}_{1}.json', league, season, resource) AS source_file
FROM checked_responses
