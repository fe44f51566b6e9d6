SELECT competition_id, season_id, competition_code, season_year, team_id, team_name, goals_for AS goals,
       goals_for / nullif(sum(goals_for) OVER (PARTITION BY competition_id, season_id), 0) AS goal_share
FROM team_results_by_season
