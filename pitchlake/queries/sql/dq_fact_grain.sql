WITH held AS (
    SELECT 'fct_matches' AS table_name, count(*) AS n FROM fct_matches GROUP BY match_key
    UNION ALL SELECT 'fct_team_matches', count(*) FROM fct_team_matches GROUP BY team_match_key
    UNION ALL SELECT 'fct_scorers', count(*) FROM fct_scorers GROUP BY player_key, team_key, season_key, competition_key
    UNION ALL SELECT 'fct_standings', count(*) FROM fct_standings GROUP BY team_key, competition_key, season_key, stage, type
), expected AS (
    SELECT 'fct_matches' AS table_name, count(*) AS entity_rows FROM int_matches
    UNION ALL SELECT 'fct_team_matches', 2 * count(*) FROM int_matches
    UNION ALL SELECT 'fct_scorers', count(*) FROM int_scorers
    UNION ALL SELECT 'fct_standings', count(*) FROM int_standings
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS row_count, count(n) AS grain_values, count(n) FILTER (n > 1) AS repeated_values,
       coalesce(max(n), 0) AS max_rows, row_count - entity_rows AS added_by_lookups, repeated_values = 0 AS passed
FROM expected LEFT JOIN held USING (table_name)
GROUP BY table_name, entity_rows
