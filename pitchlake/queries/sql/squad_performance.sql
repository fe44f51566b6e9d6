WITH members AS (
    SELECT competition_id, season_id, team_id, player_id, min(player_position) AS player_position
    FROM int_player_team_season
    WHERE COLUMNS('_id$') IS NOT NULL
    GROUP BY ALL
)
SELECT competition_id, season_id, team_id, player_id, team_name, player_name, player_position,
       coalesce(sum(goals), 0)::DOUBLE AS goals, coalesce(sum(assists), 0)::DOUBLE AS assists
FROM members
LEFT JOIN scorer_counts USING (competition_id, season_id, team_id, player_id)
LEFT JOIN team_names USING (team_id) LEFT JOIN player_names USING (player_id)
GROUP BY ALL
