SELECT side.team_id, (rank() OVER (PARTITION BY side.team_id ORDER BY match_datetime NULLS LAST, match_id NULLS LAST))::INT AS match_number,
       match_id, competition_id, match_date, home_away, opponent_id, team_name AS opponent_name, team_score, opponent_score,
       if(match_status != 'FINISHED', 'Not Played', coalesce(['Loss', 'Draw', 'Win'][edge + 2], 'Unknown')) AS result
FROM match_sides side LEFT JOIN team_names opponent ON opponent.team_id = opponent_id
WHERE side.team_id IS NOT NULL
