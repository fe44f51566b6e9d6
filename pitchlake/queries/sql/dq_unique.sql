WITH checked AS (
    SELECT 'int_competitions' AS table_name, competition_id FROM int_competitions
    UNION ALL BY NAME SELECT 'int_seasons' AS table_name, season_id FROM int_seasons
    UNION ALL BY NAME SELECT 'int_teams' AS table_name, team_id FROM int_teams
    UNION ALL BY NAME SELECT 'int_players' AS table_name, player_id FROM int_players
    UNION ALL BY NAME SELECT 'int_matches' AS table_name, match_id FROM int_matches
    UNION ALL BY NAME SELECT 'dim_competitions' AS table_name, competition_key, competition_id FROM dim_competitions
    UNION ALL BY NAME SELECT 'dim_seasons' AS table_name, season_key, season_id FROM dim_seasons
    UNION ALL BY NAME SELECT 'dim_teams' AS table_name, team_key, team_id FROM dim_teams
    UNION ALL BY NAME SELECT 'dim_players' AS table_name, player_key, player_id FROM dim_players
    UNION ALL BY NAME SELECT 'dim_date' AS table_name, date_key FROM dim_date
    UNION ALL BY NAME SELECT 'bridge_player_team_season' AS table_name, player_team_season_key FROM bridge_player_team_season
    UNION ALL BY NAME SELECT 'fct_matches' AS table_name, match_key, match_id FROM fct_matches
)
SELECT table_name, column_name, repeated_value, count(*) AS occurrences
FROM (SELECT COLUMNS(*)::VARCHAR FROM checked) UNPIVOT (repeated_value FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
GROUP BY ALL
HAVING count(*) > 1
