SELECT unnest(from_json(raw_data, '{
    "filters": {"season": "VARCHAR"},
    "competition": {"id": "BIGINT", "name": "VARCHAR", "code": "VARCHAR", "type": "VARCHAR", "emblem": "VARCHAR"},
    "season": {"id": "BIGINT", "startDate": "VARCHAR", "endDate": "VARCHAR", "currentMatchday": "VARCHAR"},
    "scorers": [{
        "player": {"id": "BIGINT", "firstName": "VARCHAR", "lastName": "VARCHAR", "dateOfBirth": "VARCHAR",
                   "nationality": "VARCHAR", "section": "VARCHAR", "position": "VARCHAR", "shirtNumber": "INT"},
        "team": {"id": "BIGINT"},
        "playedMatches": "VARCHAR", "goals": "VARCHAR", "assists": "VARCHAR", "penalties": "VARCHAR"}]}'))
FROM scorers_raw
