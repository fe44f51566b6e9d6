WITH listed AS (
    SELECT json_extract_string(raw_data, '$.competition.id')::BIGINT AS competition_id,
           json_extract_string(raw_data, '$.season.id')::BIGINT AS season_id,
           unnest(from_json(raw_data, '{"scorers": [{"player": {"id": "BIGINT"}, "goals": "VARCHAR", "assists": "VARCHAR"}]}').scorers) AS e
    FROM last_deliveries
    WHERE resource = 'scorers'
), summed AS (
    SELECT competition_id, season_id, e.player.id AS player_id,
           coalesce(sum(e.goals::DECIMAL(12, 2)), 0) AS scored, coalesce(sum(e.assists::DECIMAL(12, 2)), 0) AS assisted
    FROM listed
    GROUP BY ALL
)
SELECT competition_id, season_id, player_id, scored::DOUBLE AS goals, assisted::DOUBLE AS assists,
       (rank() OVER (PARTITION BY competition_id, season_id ORDER BY scored + assisted DESC, scored DESC))::INT AS player_rank
FROM summed
WHERE COLUMNS(*) IS NOT NULL
QUALIFY player_rank <= 10
