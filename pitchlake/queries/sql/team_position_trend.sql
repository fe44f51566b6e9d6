WITH yearly AS (
    SELECT team_id, competition_id, season_year, team_name, team_position, points
    FROM standings_table
    WHERE team_id IS NOT NULL AND competition_id IS NOT NULL AND season_year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY team_id, competition_id, season_year
                               ORDER BY played_games DESC NULLS LAST, points DESC NULLS LAST, team_position NULLS LAST) = 1
)
SELECT *, lag(season_year) OVER years AS previous_season_year,
       team_position - lag(team_position) OVER years AS position_change, points - lag(points) OVER years AS points_change
FROM yearly
WINDOW years AS (PARTITION BY team_id, competition_id ORDER BY season_year)
