WITH children AS (
    SELECT 'int_matches' AS table_name, competition_id, season_id, home_team_id, away_team_id FROM int_matches
    UNION ALL BY NAME SELECT 'int_scorers' AS table_name, competition_id, season_id, team_id FROM int_scorers
    UNION ALL BY NAME SELECT 'int_standings' AS table_name, competition_id, season_id, team_id FROM int_standings
    UNION ALL BY NAME SELECT 'int_player_team_season' AS table_name, competition_id, season_id, team_id FROM int_player_team_season
)
SELECT table_name, column_name, missing_id, count(*) AS orphan_rows
FROM children UNPIVOT (missing_id FOR column_name IN (COLUMNS('_id$')))
WHERE CASE column_name
    WHEN 'competition_id' THEN missing_id IN (SELECT competition_id FROM int_competitions)
    WHEN 'season_id' THEN missing_id IN (SELECT season_id FROM int_seasons)
    ELSE missing_id IN (SELECT team_id FROM int_teams) END IS NOT TRUE
GROUP BY ALL
