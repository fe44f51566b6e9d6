WITH members AS (
    SELECT DISTINCT team_id, season_year, player_id
    FROM int_player_team_season JOIN season_years USING (season_id)
    WHERE team_id IS NOT NULL AND player_id IS NOT NULL
), rosters AS (
    SELECT team_id, season_year, list(player_id) AS roster,
           lag(season_year) OVER years AS previous_season_year, lag(list(player_id)) OVER years AS former
    FROM members
    GROUP BY team_id, season_year
    WINDOW years AS (PARTITION BY team_id ORDER BY season_year)
), transfers AS (
    SELECT r.team_id, r.season_year, count(DISTINCT r.player_id) AS signed
    FROM (SELECT * EXCLUDE (roster), unnest(roster) AS player_id FROM rosters) r
    JOIN members m ON m.player_id = r.player_id AND m.season_year = r.previous_season_year AND m.team_id != r.team_id
    WHERE NOT list_contains(former, r.player_id)
    GROUP BY ALL
)
SELECT team_id, season_year, len(roster) AS players, previous_season_year,
       CASE WHEN former IS NOT NULL THEN len(list_intersect(roster, former)) END AS stayed,
       players - stayed AS joined, len(former) - stayed AS departed,
       CASE WHEN former IS NOT NULL THEN coalesce(signed, 0) END AS joined_from_other_team
FROM rosters LEFT JOIN transfers USING (team_id, season_year)
