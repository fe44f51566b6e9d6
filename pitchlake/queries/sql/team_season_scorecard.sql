WITH sides AS (
    SELECT DISTINCT competition_key, season_key, team_key, match_key, home_away, team_score, opponent_score
    FROM fct_team_matches WHERE result IN ('Win', 'Draw', 'Loss')
), found AS (
    SELECT competition_key AS c, season_key AS s, team_key AS t FROM fct_team_matches
    UNION SELECT competition_key, season_key, team_key FROM fct_standings
    UNION SELECT competition_key, season_key, team_key FROM fct_scorers
    UNION SELECT competition_key, season_key, team_key FROM bridge_player_team_season
), figures AS (
    SELECT c AS competition_key, s AS season_key, t AS team_key,
           (SELECT min(d.competition_code) FROM dim_competitions d WHERE d.competition_key = c) AS competition_code,
           (SELECT min(d.season_year) FROM dim_seasons d WHERE d.season_key = s) AS season_year,
           (SELECT min(d.team_name) FROM dim_teams d WHERE d.team_key = t) AS team_name,
           (SELECT count(*) FROM sides f
            WHERE f.competition_key = c AND f.season_key = s AND f.team_key = t) AS played,
           (SELECT coalesce(sum(team_score), 0)::BIGINT FROM sides f
            WHERE f.competition_key = c AND f.season_key = s AND f.team_key = t) AS goals_for,
           (SELECT max(points) FROM fct_standings f
            WHERE f.competition_key = c AND f.season_key = s AND f.team_key = t AND type = 'TOTAL') AS published_points,
           (SELECT count(DISTINCT player_key) FROM bridge_player_team_season f
            WHERE f.competition_key = c AND f.season_key = s AND f.team_key = t) AS squad_size,
           (SELECT coalesce(sum(goals), 0)::DOUBLE FROM (SELECT DISTINCT * FROM fct_scorers) f
            WHERE f.competition_key = c AND f.season_key = s AND f.team_key = t) AS scorer_goals
    FROM found WHERE c IS NOT NULL AND s IS NOT NULL AND t IS NOT NULL
)
SELECT *, scorer_goals / nullif(goals_for, 0) AS scorer_share FROM figures
