SELECT doc.season.id AS season_id, doc.competition.id AS competition_id, unnest(doc.teams) AS club
FROM (
    SELECT from_json(raw_data, '{"competition": {"id": "BIGINT"}, "season": {"id": "BIGINT"}, "teams": [{
        "id": "BIGINT", "name": "VARCHAR", "shortName": "VARCHAR", "tla": "VARCHAR", "crest": "VARCHAR", "address": "VARCHAR",
        "website": "VARCHAR", "founded": "VARCHAR", "clubColors": "VARCHAR", "venue": "VARCHAR",
        "area": {"id": "BIGINT", "name": "VARCHAR", "code": "VARCHAR", "flag": "VARCHAR"},
        "squad": [{"id": "BIGINT", "name": "VARCHAR", "position": "VARCHAR", "dateOfBirth": "VARCHAR", "nationality": "VARCHAR"}]
    }]}') AS doc
    FROM teams_raw
)
