SELECT team_id AS team_a_id, opponent_id AS team_b_id, count(*) AS meetings,
       count(*) FILTER (edge = 1) AS team_a_wins, count(*) FILTER (edge = 0) AS draws, count(*) FILTER (edge = -1) AS team_b_wins,
       sum(team_score)::BIGINT AS team_a_goals, sum(opponent_score)::BIGINT AS team_b_goals,
       count(DISTINCT competition_id) AS competitions, max(match_datetime) AS last_meeting
FROM played_sides
WHERE team_id < opponent_id
GROUP BY ALL
