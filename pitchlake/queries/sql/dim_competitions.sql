SELECT md5(coalesce(competition_id::VARCHAR, '_dbt_utils_surrogate_key_null_')) AS competition_key, *
FROM int_competitions
