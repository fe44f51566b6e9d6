SELECT competition_id, season_id, stage, team_id,
       played_games - coalesce(games, 0) AS games_gap,
       (points - coalesce(earned, 0))::BIGINT AS points_gap,
       (goals_for - coalesce(scored, 0))::BIGINT AS goals_for_gap,
       (goals_against - coalesce(conceded, 0))::BIGINT AS goals_against_gap,
       coalesce(abs(games_gap) + abs(points_gap) + abs(goals_for_gap) + abs(goals_against_gap) = 0, false) AS agrees
FROM int_standings
LEFT JOIN (
    SELECT competition_id, season_id, match_stage AS stage, team_id,
           count(*) AS games, sum(earned) AS earned, sum(team_score) AS scored, sum(opponent_score) AS conceded
    FROM played_sides
    GROUP BY ALL
) USING (competition_id, season_id, stage, team_id)
WHERE type = 'TOTAL'
