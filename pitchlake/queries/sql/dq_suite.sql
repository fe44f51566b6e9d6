WITH declared AS (
    SELECT table_name, check_name, unnest(targets) AS target
    FROM (VALUES
        ('int_competitions', 'unique', ['competition_id']), ('int_seasons', 'unique', ['season_id']),
        ('int_teams', 'unique', ['team_id']), ('int_players', 'unique', ['player_id']), ('int_matches', 'unique', ['match_id']),
        ('dim_competitions', 'unique', ['competition_key', 'competition_id']), ('dim_seasons', 'unique', ['season_key', 'season_id']),
        ('dim_teams', 'unique', ['team_key', 'team_id']), ('dim_players', 'unique', ['player_key', 'player_id']),
        ('dim_date', 'unique', ['date_key']), ('bridge_player_team_season', 'unique', ['player_team_season_key']),
        ('fct_matches', 'unique', ['match_key', 'match_id']),
        ('int_matches', 'accepted_values', ['match_result']), ('fct_matches', 'accepted_values', ['match_result']),
        ('bridge_player_team_season', 'unique_combination', ['player_key,team_key,season_key,competition_key']),
        ('fct_standings', 'unique_combination', ['team_key,competition_key,season_key,type']),
        ('fct_matches', 'expression', ['scores_not_negative']),
        ('fct_scorers', 'expression', ['counts_not_negative', 'ratio_not_negative']),
        ('fct_standings', 'expression', ['difference_matches', 'figures_not_negative'])
    ) AS checks(table_name, check_name, targets)
), found AS (
    SELECT *, 0 AS n FROM declared
    UNION ALL SELECT table_name, 'not_null', column_name, null_rows FROM dq_not_null
    UNION ALL SELECT table_name, 'unique', column_name, 1 FROM dq_unique
    UNION ALL SELECT table_name, 'accepted_values', 'match_result', 1 FROM dq_accepted_values
    UNION ALL SELECT table_name, 'expression', rule_name, 1 FROM dq_expression
    UNION ALL SELECT declared.*, 1 FROM declared JOIN dq_unique_combination USING (table_name) WHERE check_name = 'unique_combination'
)
SELECT table_name, check_name, target, sum(n)::BIGINT AS failures, sum(n) = 0 AS passed FROM found GROUP BY ALL
