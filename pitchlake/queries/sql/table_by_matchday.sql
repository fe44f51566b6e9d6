WITH sides AS (
    SELECT struct_pack(competition_id, season_id, match_stage, match_group) AS league, match_matchday, team_id, earned, team_score, opponent_score
    FROM played_sides
    WHERE COLUMNS(['competition_id', 'season_id', 'match_matchday', 'team_id', 'opponent_id']) IS NOT NULL
), totals AS (
    SELECT league, matchday, team_id, count(*) FILTER (match_matchday <= matchday) AS played,
           sum(if(match_matchday <= matchday, earned, 0))::BIGINT AS points,
           sum(if(match_matchday <= matchday, team_score::BIGINT - opponent_score, 0))::BIGINT AS goal_difference,
           sum(if(match_matchday <= matchday, team_score, 0))::BIGINT AS goals_for
    FROM sides JOIN (SELECT DISTINCT league, match_matchday AS matchday FROM sides) USING (league)
    GROUP BY league, matchday, team_id
)
SELECT league.*, * EXCLUDE (league), (rank() OVER (PARTITION BY league, matchday ORDER BY points DESC, goal_difference DESC))::INT AS place
FROM totals
