WITH duties AS (
    SELECT source_file, place, official.id AS referee_id, competition_id, home_team_score::BIGINT AS home, away_team_score AS away,
           min(official.name) AS name
    FROM (SELECT *, unnest(referees) AS official FROM listed_matches WHERE object_id IS NULL AND match_status = 'FINISHED')
    GROUP BY ALL
)
SELECT referee_id, min(name) AS referee_name, count(*) AS matches, count(DISTINCT competition_id) AS competitions,
       count(*) FILTER (home > away) AS home_wins, count(*) FILTER (home = away) AS draws, count(*) FILTER (home < away) AS away_wins,
       avg(home + away) AS goals_per_match, avg((home > away)::INT) AS home_win_rate
FROM duties
WHERE COLUMNS(['referee_id', 'home', 'away']) IS NOT NULL
GROUP BY referee_id
