SELECT DISTINCT league, resource
FROM config_competitions, unnest(['standings', 'matches', 'scorers', 'teams']) AS known(resource)
WHERE league IS NOT NULL
