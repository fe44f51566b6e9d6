SELECT competition_id, season_id, competition_code, season_year, match_matchday AS matchday,
       count(*) // 2 AS played_matches, sum(team_score)::BIGINT AS goals
FROM played_sides LEFT JOIN competition_codes USING (competition_id) LEFT JOIN season_years USING (season_id)
GROUP BY ALL
