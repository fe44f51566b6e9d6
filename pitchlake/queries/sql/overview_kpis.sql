WITH seen AS (
    SELECT competition_id, season_id, CASE WHEN match_status = 'FINISHED' THEN home_team_score::BIGINT + away_team_score END AS scored
    FROM int_matches
    UNION ALL BY NAME
    SELECT competition_id, season_id, player_id, team_id FROM int_player_team_season
)
SELECT competition_id, season_id, competition_code, season_year,
       count(scored) AS played_matches, coalesce(sum(scored), 0)::BIGINT AS goals, avg(scored) AS goals_per_match,
       count(DISTINCT player_id) AS players, count(DISTINCT team_id) AS teams
FROM seen LEFT JOIN competition_codes USING (competition_id) LEFT JOIN season_years USING (season_id)
GROUP BY ALL
