WITH listings AS (
    SELECT match_id, object_id IS NULL AS is_base,
           struct_pack(competition_id, season_id, match_datetime, match_status, home_team_id, away_team_id,
                       match_result, home_team_score, away_team_score) AS state
    FROM listed_matches
    WHERE match_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id, is_base ORDER BY object_id DESC, seen_at DESC, source_file DESC, place DESC) = 1
)
SELECT match_id, unnest(coalesce(changed.state, base.state)),
       CASE WHEN base.is_base IS NULL THEN 'inserted'
            WHEN NOT changed.is_base AND changed.state IS DISTINCT FROM base.state THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM (SELECT * FROM listings WHERE is_base) base FULL JOIN (SELECT * FROM listings WHERE NOT is_base) changed USING (match_id)
