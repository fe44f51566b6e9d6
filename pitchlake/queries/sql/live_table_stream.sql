WITH sides AS (
    SELECT competition_id, season_id, [home_team_id, away_team_id][side] AS team_id,
           [home_team_score, away_team_score][side] AS scored, [home_team_score, away_team_score][-side] AS conceded
    FROM listed_matches, unnest([1, 2]) AS two(side)
    WHERE match_status = 'FINISHED' AND object_id IN (SELECT object_id FROM last_deliveries)
)
SELECT competition_id, season_id, team_id, count(*) AS played, count(*) FILTER (scored > conceded) AS wins,
       count(*) FILTER (scored = conceded) AS draws, count(*) FILTER (scored < conceded) AS losses,
       sum(scored)::BIGINT AS goals_for, sum(conceded)::BIGINT AS goals_against, 3 * wins + draws AS points
FROM sides
WHERE COLUMNS(*) IS NOT NULL
GROUP BY competition_id, season_id, team_id
