SELECT competition_id, season_id, competition_code, season_year, home_away, count(*) AS played,
       count(*) FILTER (edge = 1) AS wins, count(*) FILTER (edge = 0) AS draws, count(*) FILTER (edge = -1) AS losses,
       sum(team_score)::BIGINT AS goals_for, sum(opponent_score)::BIGINT AS goals_against, avg((edge = 1)::INT) AS win_rate
FROM played_sides LEFT JOIN competition_codes USING (competition_id) LEFT JOIN season_years USING (season_id)
GROUP BY ALL
