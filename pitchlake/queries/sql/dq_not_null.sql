WITH nulls AS (
    SELECT 'int_competitions' AS table_name, count(*) - count(COLUMNS('_(id|name)$')) FROM int_competitions
    UNION ALL BY NAME SELECT 'int_seasons' AS table_name, count(*) - count(COLUMNS('_id$')) FROM int_seasons
    UNION ALL BY NAME SELECT 'int_teams' AS table_name, count(*) - count(COLUMNS('team_id')) FROM int_teams
    UNION ALL BY NAME SELECT 'int_players' AS table_name, count(*) - count(COLUMNS('_(id|name)$')) FROM int_players
    UNION ALL BY NAME SELECT 'int_player_team_season' AS table_name, count(*) - count(COLUMNS('(player|team|season)_id'))
        FROM int_player_team_season
    UNION ALL BY NAME SELECT 'int_matches' AS table_name, count(*) - count(COLUMNS('(match|competition|season)_id')) FROM int_matches
    UNION ALL BY NAME SELECT 'int_referees' AS table_name, count(*) - count(COLUMNS('_id$')) FROM int_referees
    UNION ALL BY NAME SELECT 'int_scorers' AS table_name, count(*) - count(COLUMNS('_id$')) FROM int_scorers
    UNION ALL BY NAME SELECT 'int_standings' AS table_name, count(*) - count(COLUMNS('_id$')) FROM int_standings
    UNION ALL BY NAME SELECT 'dim_competitions' AS table_name, count(*) - count(COLUMNS('_(key|id|name)$')) FROM dim_competitions
    UNION ALL BY NAME SELECT 'dim_seasons' AS table_name, count(*) - count(COLUMNS('_(key|id|year)$')) FROM dim_seasons
    UNION ALL BY NAME SELECT 'dim_teams' AS table_name, count(*) - count(COLUMNS('team_(key|id|name)')) FROM dim_teams
    UNION ALL BY NAME SELECT 'dim_players' AS table_name, count(*) - count(COLUMNS('_(key|id|name)$')) FROM dim_players
    UNION ALL BY NAME SELECT 'dim_date' AS table_name, count(*) - count(COLUMNS('_key$')) FROM dim_date
    UNION ALL BY NAME SELECT 'bridge_player_team_season' AS table_name, count(*) - count(COLUMNS('_key$'))
        FROM bridge_player_team_season
    UNION ALL BY NAME SELECT 'fct_matches' AS table_name,
        count(*) - count(COLUMNS('match_id|(match|competition|season|date|home_team|away_team)_key')) FROM fct_matches
    UNION ALL BY NAME SELECT 'fct_scorers' AS table_name, count(*) - count(COLUMNS('_key$|played_matches|^goals$')) FROM fct_scorers
    UNION ALL BY NAME SELECT 'fct_standings' AS table_name,
        count(*) - count(COLUMNS('_key$|stage|type|played_games|points|^goals_')) FROM fct_standings
)
SELECT * FROM nulls UNPIVOT (null_rows FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
