SELECT player_id, competition_id, player_name, competition_code,
       min(season_year) AS first_season, max(season_year) AS last_season, count(DISTINCT season_id) AS seasons,
       sum(COLUMNS(['played_matches', 'goals', 'assists']))::DOUBLE,
       sum(goals + assists)::DOUBLE / nullif(sum(played_matches), 0)::DOUBLE AS contribution_per_match
FROM scorer_counts
LEFT JOIN competition_codes USING (competition_id) LEFT JOIN season_years USING (season_id) LEFT JOIN player_names USING (player_id)
GROUP BY ALL
