SELECT *, count(*) AS occurrences
FROM (
    SELECT 'bridge_player_team_season' AS table_name, player_key, team_key, season_key, competition_key FROM bridge_player_team_season
    UNION ALL BY NAME
    SELECT 'fct_standings' AS table_name, team_key, season_key, competition_key, type FROM fct_standings
)
GROUP BY ALL
HAVING count(*) > 1
