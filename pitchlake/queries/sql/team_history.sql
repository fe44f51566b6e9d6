WITH seen AS (
    SELECT seen_at, unnest(from_json(raw_data, '{"teams": [{"id": "BIGINT", "name": "VARCHAR", "venue": "VARCHAR"}]}').teams) AS club
    FROM document_versions
    WHERE resource = 'teams'
), observed AS (
    SELECT * FROM seen
    WHERE club.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY club.id, seen_at ORDER BY club.name DESC NULLS LAST, club.venue DESC NULLS LAST) = 1
), changed AS (
    SELECT * FROM observed QUALIFY lag(club) OVER (PARTITION BY club.id ORDER BY seen_at) IS DISTINCT FROM club
)
SELECT club.id AS team_id, (row_number() OVER life)::INT AS version_number, club.name AS team_name, club.venue AS team_venue,
       seen_at AS valid_from, lead(seen_at) OVER life AS valid_to, valid_to IS NULL AS is_current
FROM changed
WINDOW life AS (PARTITION BY club.id ORDER BY seen_at)
