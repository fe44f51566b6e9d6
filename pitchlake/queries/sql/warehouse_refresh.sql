WITH copies AS (
    SELECT 'int_competitions' AS table_name, count(*) AS n FROM int_competitions t GROUP BY t
    UNION ALL SELECT 'int_seasons', count(*) FROM int_seasons t GROUP BY t
    UNION ALL SELECT 'int_teams', count(*) FROM int_teams t GROUP BY t
    UNION ALL SELECT 'int_players', count(*) FROM int_players t GROUP BY t
    UNION ALL SELECT 'int_player_team_season', count(*) FROM int_player_team_season t GROUP BY t
    UNION ALL SELECT 'int_matches', count(*) FROM int_matches t GROUP BY t
    UNION ALL SELECT 'int_referees', count(*) FROM int_referees t GROUP BY t
    UNION ALL SELECT 'int_scorers', count(*) FROM int_scorers t GROUP BY t
    UNION ALL SELECT 'int_standings', count(*) FROM int_standings t GROUP BY t
    UNION ALL SELECT 'dim_competitions', count(*) FROM dim_competitions t GROUP BY t
    UNION ALL SELECT 'dim_seasons', count(*) FROM dim_seasons t GROUP BY t
    UNION ALL SELECT 'dim_teams', count(*) FROM dim_teams t GROUP BY t
    UNION ALL SELECT 'dim_players', count(*) FROM dim_players t GROUP BY t
    UNION ALL SELECT 'dim_date', count(*) FROM dim_date t GROUP BY t
    UNION ALL SELECT 'bridge_player_team_season', count(*) FROM bridge_player_team_season t GROUP BY t
    UNION ALL SELECT 'fct_matches', count(*) FROM fct_matches t GROUP BY t
    UNION ALL SELECT 'fct_scorers', count(*) FROM fct_scorers t GROUP BY t
    UNION ALL SELECT 'fct_standings', count(*) FROM fct_standings t GROUP BY t
    UNION ALL SELECT 'fct_team_matches', count(*) FROM fct_team_matches t GROUP BY t
)
SELECT table_name, if(starts_with(table_name, 'int_'), 'intermediate', 'marts') AS layer,
       coalesce(sum(n), 0)::BIGINT AS row_count, count(n) AS distinct_rows
FROM table_needs LEFT JOIN copies USING (table_name)
GROUP BY table_name
