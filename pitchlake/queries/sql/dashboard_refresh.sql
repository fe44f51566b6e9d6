SELECT 'overview_kpis' AS dataset, 'overview' AS page, count(*) AS row_count FROM overview_kpis
UNION ALL SELECT 'goals_by_matchday', 'overview', count(*) FROM goals_by_matchday
UNION ALL SELECT 'goals_by_team', 'overview', count(*) FROM goals_by_team
UNION ALL SELECT 'home_away_split', 'overview', count(*) FROM home_away_split
UNION ALL SELECT 'competition_leaders', 'standings', count(*) FROM competition_leaders
UNION ALL SELECT 'standings_table', 'standings', count(*) FROM standings_table
UNION ALL SELECT 'team_results_by_season', 'team', count(*) FROM team_results_by_season
UNION ALL SELECT 'team_position_trend', 'team', count(*) FROM team_position_trend
UNION ALL SELECT 'team_match_history', 'team', count(*) FROM team_match_history
UNION ALL SELECT 'top_contributors', 'player', count(*) FROM top_contributors
UNION ALL SELECT 'player_season_trend', 'player', count(*) FROM player_season_trend
UNION ALL SELECT 'player_competition_history', 'player', count(*) FROM player_competition_history
UNION ALL SELECT 'squad_performance', 'player', count(*) FROM squad_performance
UNION ALL SELECT 'multi_team_players', 'player', count(*) FROM multi_team_players
