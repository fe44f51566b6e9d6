SELECT DISTINCT *
FROM (
    SELECT player_id, player.name, player.dateOfBirth, player.nationality FROM listed_squads
    UNION ALL
    SELECT player_id, coalesce(player.firstName, '') || ' ' || coalesce(player.lastName, ''), player.dateOfBirth, player.nationality
    FROM listed_scorers ANTI JOIN listed_squads USING (player_id)
) AS people(player_id, player_name, player_dateofbirth, player_nationality)
