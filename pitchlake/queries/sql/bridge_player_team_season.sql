SELECT md5(array_to_string([coalesce(part, '_dbt_utils_surrogate_key_null_')
           FOR part IN [player_key, team_key, known.season_id::VARCHAR, competition_key]], '-')) AS player_team_season_key,
       player_key, team_key, season_key, competition_key, member.* EXCLUDE (player_id, team_id, season_id, competition_id)
FROM int_player_team_season member
LEFT JOIN dim_competitions USING (competition_id)
LEFT JOIN dim_seasons known USING (season_id)
LEFT JOIN dim_teams USING (team_id)
LEFT JOIN dim_players USING (player_id)
