WITH sides AS (
    SELECT *, ['Home', 'Away'][side] AS home_away,
           [home_team_key, away_team_key][side] AS team_key, [home_team_key, away_team_key][-side] AS opponent_team_key,
           [home_team_score, away_team_score][side] AS team_score, [home_team_score, away_team_score][-side] AS opponent_score
    FROM fct_matches, unnest([1, 2]) AS two(side)
)
SELECT md5(coalesce(match_id::VARCHAR, '_dbt_utils_surrogate_key_null_') || '-'
           || coalesce(team_key, '_dbt_utils_surrogate_key_null_')) AS team_match_key,
       match_key, match_id, competition_key, season_key, date_key, team_key, opponent_team_key, team_name, opponent_team_name,
       strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS match_date, home_away, team_score, opponent_score,
       if(match_status != 'FINISHED', 'Not Played',
          coalesce(['Loss', 'Draw', 'Win'][2 + sign(team_score::BIGINT - opponent_score)], 'Unknown')) AS result,
       match_status, match_matchday, match_stage, match_group
FROM sides
LEFT JOIN dim_teams USING (team_key)
LEFT JOIN (SELECT team_key AS opponent_team_key, team_name AS opponent_team_name FROM dim_teams) USING (opponent_team_key)
