SELECT match_id, official.id AS refree_id, official.name AS refree_name, official.nationality AS refree_nationality
FROM (SELECT match_id, unnest(referees) AS official FROM listed_matches WHERE object_id IS NULL)
