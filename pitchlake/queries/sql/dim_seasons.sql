SELECT md5(coalesce(season_id::VARCHAR, '_dbt_utils_surrogate_key_null_') || '-'
           || coalesce(season_year, '_dbt_utils_surrogate_key_null_')) AS season_key, *
FROM int_seasons
