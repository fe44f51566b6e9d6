WITH parsed AS (
    SELECT unnest(from_json(raw_data, '{"competition": {"id": "BIGINT"}, "season": {"id": "BIGINT"}, "standings": [{
        "stage": "VARCHAR", "type": "VARCHAR", "table": [{
            "team": {"id": "BIGINT"}, "position": "INT", "playedGames": "INT", "form": "VARCHAR", "won": "INT", "draw": "INT",
            "lost": "INT", "points": "INT", "goalsFor": "INT", "goalsAgainst": "INT", "goalDifference": "INT"}]}]}'))
    FROM standings_raw
), blocks AS (
    SELECT competition.id AS competition_id, season.id AS season_id, unnest(standings) AS block FROM parsed
)
SELECT e.team.id AS team_id, competition_id, season_id, stage, type, e.position AS team_position, e.playedGames AS played_games,
       e.form, e.won, e.draw, e.lost, e.points, e.goalsFor AS goals_for, e.goalsAgainst AS goals_against,
       e.goalDifference AS goals_difference
FROM (SELECT competition_id, season_id, block.stage, block.type, unnest(block."table") AS e FROM blocks)
