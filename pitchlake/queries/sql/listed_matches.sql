-- Every match of every version of a matches document.
WITH parsed AS (
    SELECT source_file, object_id, seen_at, from_json(raw_data, '{"matches": [{
        "id": "BIGINT", "utcDate": "VARCHAR", "status": "VARCHAR", "matchday": "INT", "stage": "VARCHAR", "group": "VARCHAR",
        "competition": {"id": "BIGINT"}, "season": {"id": "BIGINT"}, "homeTeam": {"id": "BIGINT"}, "awayTeam": {"id": "BIGINT"},
        "score": {"winner": "VARCHAR", "duration": "VARCHAR", "fullTime": {"home": "INT", "away": "INT"}},
        "referees": [{"id": "BIGINT", "name": "VARCHAR", "nationality": "VARCHAR"}]}]}').matches AS matches
    FROM document_versions
    WHERE resource = 'matches'
)
SELECT source_file, object_id, seen_at, place, m.referees,
       m.competition.id AS competition_id, m.season.id AS season_id, m.id AS match_id,
       (m.utcDate::TIMESTAMPTZ AT TIME ZONE 'UTC')::DATE AS match_date, m.utcDate::TIMESTAMPTZ AS match_datetime,
       m.status AS match_status, m.matchday AS match_matchday, m.stage AS match_stage, m."group" AS match_group,
       m.homeTeam.id AS home_team_id, m.awayTeam.id AS away_team_id, m.score.winner AS match_result,
       [home_team_id, away_team_id][list_position(['HOME_TEAM', 'AWAY_TEAM'], match_result)] AS winner_team_id,
       m.score.duration, m.score.fullTime.home AS home_team_score, m.score.fullTime.away AS away_team_score
FROM (SELECT * EXCLUDE (matches), unnest(matches) AS m, generate_subscripts(matches, 1) AS place FROM parsed)
