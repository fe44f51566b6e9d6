WITH best AS (
    SELECT competition_id, season_id, competition_code, season_year, team_id, team_name, points, goals_difference
    FROM standings_table
    WHERE team_id IS NOT NULL AND points IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY competition_id, season_id, team_id ORDER BY points DESC, goals_difference DESC NULLS LAST) = 1
)
SELECT *, (rank() OVER (PARTITION BY competition_id, season_id ORDER BY points DESC, goals_difference DESC NULLS LAST))::INT AS leader_rank
FROM best
QUALIFY leader_rank <= 3
