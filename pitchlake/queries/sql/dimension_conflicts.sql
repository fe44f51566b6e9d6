WITH described AS (
    SELECT 'int_competitions' AS table_name, competition_id AS entity_id, to_json(t) AS attributes FROM int_competitions t
    UNION ALL SELECT 'int_seasons', season_id, to_json(t) FROM int_seasons t
    UNION ALL SELECT 'int_teams', team_id, to_json(t) FROM int_teams t
    UNION ALL SELECT 'int_players', player_id, to_json(t) FROM int_players t
), seen AS (
    SELECT DISTINCT table_name, entity_id, column_name, json_extract_string(attributes, column_name) AS value
    FROM (SELECT *, unnest(json_keys(attributes)) AS column_name FROM described WHERE entity_id IS NOT NULL)
)
SELECT table_name, entity_id, column_name, count(*) AS variants, count(*) > count(value) AS has_null,
       min(value) AS lowest_value, max(value) AS highest_value
FROM seen
GROUP BY ALL
HAVING count(*) > 1
