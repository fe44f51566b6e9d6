WITH in_squad AS (
    SELECT DISTINCT [player_id, team_id, season_id, competition_id] AS ids, player.position FROM listed_squads
), in_scorers AS (
    SELECT DISTINCT [player_id, team_id, season_id, competition_id] AS ids, player.section, player.position, player.shirtNumber
    FROM listed_scorers
), paired AS (
    SELECT ids, section AS player_section, coalesce(a.position, b.position) AS player_position, shirtNumber AS player_shirt_number,
           CASE WHEN a.ids IS NULL THEN 'scorers' WHEN b.ids IS NULL THEN 'squad' ELSE 'both' END AS relationship_source
    FROM in_squad a FULL JOIN in_scorers b USING (ids)
)
SELECT ids[1] AS player_id, ids[2] AS team_id, ids[3] AS season_id, ids[4] AS competition_id, * EXCLUDE (ids)
FROM (
    SELECT * FROM paired WHERE list_count(ids) = 4
    UNION ALL BY NAME
    SELECT DISTINCT ids FROM paired WHERE list_count(ids) < 4
)
