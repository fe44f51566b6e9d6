SELECT md5(coalesce(team_id::VARCHAR, '_dbt_utils_surrogate_key_null_')) AS team_key,
       COLUMNS('^team_(id|name|short_name|tla|crest|club_colors)$'), team_founded,
       COLUMNS('^team_(address|website|venue)$'), COLUMNS('^area_')
FROM int_teams
