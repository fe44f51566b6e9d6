SELECT team_key, competition_key, season_key, stage, type, team_position, form,
       entry.* EXCLUDE (team_id, competition_id, season_id, stage, type, team_position, form)
FROM int_standings entry
LEFT JOIN dim_competitions USING (competition_id)
LEFT JOIN dim_seasons USING (season_id)
LEFT JOIN dim_teams USING (team_id)
