SELECT table_name, rule_name, competition_key, season_key, match_key, team_key, player_key
FROM (
    SELECT 'fct_matches' AS table_name, 'scores_not_negative' AS rule_name, * FROM fct_matches
    WHERE least(home_team_score, away_team_score) < 0
    UNION ALL BY NAME
    SELECT 'fct_scorers' AS table_name, 'counts_not_negative' AS rule_name, * FROM fct_scorers
    WHERE least(played_matches, goals, assists, penalties) < 0
    UNION ALL BY NAME
    SELECT 'fct_scorers' AS table_name, 'ratio_not_negative' AS rule_name, * FROM fct_scorers
    WHERE goals_and_assits_ratio < 0
    UNION ALL BY NAME
    SELECT 'fct_standings' AS table_name, 'difference_matches' AS rule_name, * FROM fct_standings
    WHERE goals_for::BIGINT - goals_against != goals_difference
    UNION ALL BY NAME
    SELECT 'fct_standings' AS table_name, 'figures_not_negative' AS rule_name, * FROM fct_standings
    WHERE least(played_games, won, draw, lost, points, goals_for, goals_against) < 0
)
