SELECT player_id, team_id, season_id, competition_id, coalesce(COLUMNS(['played_matches', 'goals', 'assists', 'penalties']), 0)
FROM int_scorers
WHERE player_id IS NOT NULL
