SELECT table_name, match_result AS bad_value, count(*) AS occurrences
FROM (SELECT 'int_matches' AS table_name, match_result FROM int_matches UNION ALL SELECT 'fct_matches', match_result FROM fct_matches)
WHERE match_result NOT IN ('HOME_TEAM', 'AWAY_TEAM', 'DRAW')
GROUP BY ALL
