SELECT season_id, min(season_year) AS season_year FROM int_seasons WHERE season_year IS NOT NULL GROUP BY ALL
