-- Each match as its home team and as its away team sees it.
SELECT *, ['Home', 'Away'][side] AS home_away,
       [home_team_id, away_team_id][side] AS team_id, [home_team_id, away_team_id][-side] AS opponent_id,
       [home_team_score, away_team_score][side] AS team_score, [home_team_score, away_team_score][-side] AS opponent_score,
       sign(team_score::BIGINT - opponent_score) AS edge, [0, 1, 3][edge + 2] AS earned
FROM int_matches, unnest([1, 2]) AS two(side)
