SELECT player_id, min(player_name) AS player_name FROM int_players GROUP BY ALL
