SELECT md5(coalesce(match_id::VARCHAR, '_dbt_utils_surrogate_key_null_')) AS match_key, match_id, competition_key, season_key,
       CASE WHEN match_date BETWEEN '2020-01-01' AND '2030-12-30' THEN strftime(match_date, '%Y%m%d')::INT END AS date_key,
       match_datetime, home_team_key, away_team_key, home_team_score, away_team_score, winner_team_key,
       match_result, match_status, duration, match_matchday, match_stage, match_group
FROM int_matches
LEFT JOIN dim_competitions USING (competition_id)
LEFT JOIN dim_seasons USING (season_id)
LEFT JOIN dim_teams AS home(home_team_key, home_team_id) USING (home_team_id)
LEFT JOIN dim_teams AS away(away_team_key, away_team_id) USING (away_team_id)
LEFT JOIN dim_teams AS winner(winner_team_key, winner_team_id) USING (winner_team_id)
