SELECT team_id, min(team_name) AS team_name, min(team_crest) AS team_crest, min(team_venue) AS team_venue
FROM int_teams
GROUP BY ALL
