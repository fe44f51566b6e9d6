WITH versions AS (
    SELECT source_file, object_id, row_number() OVER (PARTITION BY source_file ORDER BY object_id NULLS FIRST) AS version
    FROM document_versions
    WHERE resource = 'matches'
), states AS (
    SELECT v.source_file, version, match_id,
           {status: match_status, kickoff: match_datetime, home: home_team_score, away: away_team_score} AS state
    FROM listed_matches m JOIN versions v ON m.source_file = v.source_file AND m.object_id IS NOT DISTINCT FROM v.object_id
    WHERE match_id IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY v.source_file, version, match_id)
), compared AS (
    SELECT source_file, version, match_id, was, state
    FROM states FULL JOIN (SELECT source_file, version + 1 AS version, match_id, state AS was FROM states) USING (source_file, version, match_id)
)
SELECT object_id, match_id, source_file,
       CASE WHEN was IS NULL THEN 'added' WHEN state IS NULL THEN 'removed' ELSE 'modified' END AS change_type,
       was.status AS old_status, state.status AS new_status, was.kickoff AS old_kickoff, state.kickoff AS new_kickoff,
       was.home AS old_home_score, state.home AS new_home_score, was.away AS old_away_score, state.away AS new_away_score
FROM compared JOIN versions USING (source_file, version)
WHERE object_id IS NOT NULL AND was IS DISTINCT FROM state
