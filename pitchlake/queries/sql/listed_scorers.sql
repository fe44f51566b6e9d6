SELECT entry.player.id AS player_id, entry.team.id AS team_id, season_id, competition_id, unnest(entry)
FROM (SELECT season.id AS season_id, competition.id AS competition_id, unnest(scorers) AS entry FROM scorer_documents)
