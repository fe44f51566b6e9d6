-- Every warehouse table with all the tables behind it, directly or not.
WITH groups AS (
    SELECT ['int_competitions', 'dim_competitions', 'int_seasons', 'dim_seasons', 'int_teams', 'dim_teams'] AS shared,
           ['int_players', 'dim_players'] AS people
)
SELECT listed.*
FROM groups, LATERAL (VALUES
    ('int_competitions', []), ('int_seasons', []), ('int_teams', []), ('int_players', []), ('int_player_team_season', []),
    ('int_matches', []), ('int_referees', []), ('int_scorers', []), ('int_standings', []), ('dim_date', []),
    ('dim_competitions', ['int_competitions']), ('dim_seasons', ['int_seasons']),
    ('dim_teams', ['int_teams']), ('dim_players', ['int_players']),
    ('bridge_player_team_season', shared || people || ['int_player_team_season']),
    ('fct_matches', shared || ['int_matches', 'dim_date']),
    ('fct_scorers', shared || people || ['int_scorers']),
    ('fct_standings', shared || ['int_standings']),
    ('fct_team_matches', shared || ['int_matches', 'dim_date', 'fct_matches'])
) AS listed(table_name, needs)
