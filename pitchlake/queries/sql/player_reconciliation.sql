WITH seen AS (
    SELECT 'squad' AS source, player_id, nullif(trim(player.name, ' '), '') AS name, player.dateOfBirth AS birth, player.nationality
    FROM listed_squads
    UNION ALL
    SELECT 'scorers', player_id, nullif(trim(concat_ws(' ', player.firstName, player.lastName), ' '), ''),
           player.dateOfBirth, player.nationality
    FROM listed_scorers
), known AS (
    SELECT source, player_id, nullif(list_sort(list_distinct(list(COLUMNS(['name', 'birth', 'nationality'])))), [])
    FROM seen
    WHERE player_id IS NOT NULL
    GROUP BY ALL
)
SELECT a.player_id, b.player_id IS NOT NULL AS in_squad,
       CASE a.name = b.name WHEN true THEN 'same' WHEN false THEN 'differs' ELSE 'unknown' END AS name_state,
       CASE a.birth = b.birth WHEN true THEN 'same' WHEN false THEN 'differs' ELSE 'unknown' END AS birth_state,
       CASE a.nationality = b.nationality WHEN true THEN 'same' WHEN false THEN 'differs' ELSE 'unknown' END AS nationality_state
FROM known a LEFT JOIN known b ON a.player_id = b.player_id AND b.source = 'squad'
WHERE a.source = 'scorers'
