SELECT 'standings' AS resource, * FROM standings_raw
UNION ALL SELECT 'matches', * FROM matches_raw
UNION ALL SELECT 'scorers', * FROM scorers_raw
UNION ALL SELECT 'teams', * FROM teams_raw
