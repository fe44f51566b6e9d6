WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY match_id) AS copies, [
        (SELECT count(*) FROM int_competitions c WHERE c.competition_id = m.competition_id),
        (SELECT count(*) FROM int_seasons s WHERE s.season_id = m.season_id),
        (SELECT count(*) FROM int_teams WHERE team_id = home_team_id),
        (SELECT count(*) FROM int_teams WHERE team_id = away_team_id)
    ] AS parents
    FROM int_matches m
)
SELECT match_id, competition_id, season_id,
       CASE WHEN match_id IS NULL THEN 'null_id'
            WHEN copies > 1 THEN 'repeated_id'
            WHEN list_min(parents) = 0 THEN 'unknown_reference'
            WHEN list_max(parents) > 1 THEN 'ambiguous_reference'
            WHEN match_date IS NULL OR match_date NOT BETWEEN '2020-01-01' AND '2030-12-30' THEN 'bad_date'
            WHEN match_result NOT IN ('HOME_TEAM', 'AWAY_TEAM', 'DRAW') THEN 'bad_result'
            WHEN least(home_team_score, away_team_score) < 0 THEN 'negative_score'
            ELSE 'published' END AS verdict
FROM counted
