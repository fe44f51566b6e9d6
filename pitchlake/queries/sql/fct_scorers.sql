SELECT player_key, team_key, season_key, competition_key, scorer.* EXCLUDE (player_id, team_id, season_id, competition_id),
       CASE WHEN played_matches != 0 THEN list_sum([0, goals, assists])::DOUBLE / played_matches::DOUBLE END AS goals_and_assits_ratio
FROM int_scorers scorer
LEFT JOIN dim_competitions USING (competition_id)
LEFT JOIN dim_seasons USING (season_id)
LEFT JOIN dim_teams USING (team_id)
LEFT JOIN dim_players USING (player_id)
