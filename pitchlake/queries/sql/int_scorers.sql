SELECT player_id, team_id, season_id, competition_id, playedMatches::DECIMAL(12, 2) AS played_matches,
       COLUMNS(['goals', 'assists', 'penalties'])::DECIMAL(12, 2)
FROM listed_scorers
