SELECT player.id AS player_id, team_id, season_id, competition_id, player
FROM (SELECT club.id AS team_id, season_id, competition_id, unnest(club.squad) AS player FROM listed_teams)
