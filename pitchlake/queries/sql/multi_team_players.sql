SELECT player_id, player_name, count(*) AS team_count, coalesce(string_agg(team_name, ', ' ORDER BY team_name), '') AS team_names
FROM (SELECT DISTINCT player_id, team_id FROM int_player_team_season WHERE player_id IS NOT NULL AND team_id IS NOT NULL)
LEFT JOIN team_names USING (team_id) LEFT JOIN player_names USING (player_id)
GROUP BY ALL
HAVING count(*) > 1
