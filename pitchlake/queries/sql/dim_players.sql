SELECT md5(coalesce(player_id::VARCHAR, '_dbt_utils_surrogate_key_null_')) AS player_key, *
FROM int_players
