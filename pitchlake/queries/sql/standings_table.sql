SELECT competition_id, season_id, competition_code, season_year, stage, team_id, team_name, team_crest, team_venue,
       team_position, played_games, won, draw, lost, goals_for, goals_against, goals_difference, points, form
FROM int_standings
LEFT JOIN competition_codes USING (competition_id) LEFT JOIN season_years USING (season_id) LEFT JOIN team_names USING (team_id)
WHERE type = 'TOTAL'
