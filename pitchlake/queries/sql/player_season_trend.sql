WITH yearly AS (
    SELECT player_id, season_year, player_name, sum(goals)::DOUBLE AS goals, sum(assists)::DOUBLE AS assists
    FROM scorer_counts JOIN season_years USING (season_id) LEFT JOIN player_names USING (player_id)
    GROUP BY ALL
)
SELECT *, lag(season_year) OVER years AS previous_season_year,
       goals - lag(goals) OVER years AS goals_change, assists - lag(assists) OVER years AS assists_change
FROM yearly
WINDOW years AS (PARTITION BY player_id ORDER BY season_year)
