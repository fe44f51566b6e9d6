WITH careers AS (
    SELECT team_id, max(match_datetime) AS last_played_at,
           reverse(string_agg('LDW'[edge + 2], '' ORDER BY match_datetime, match_id NULLS FIRST, team_score, opponent_score)) AS letters
    FROM played_sides
    WHERE team_id IS NOT NULL AND match_datetime IS NOT NULL
    GROUP BY team_id
)
SELECT team_id, len(letters) AS played, array_to_string(string_split(letters[:5], ''), ',') AS form,
       list_sum([instr('LD.W', letter) - 1 FOR letter IN string_split(letters[:5], '')])::INT AS form_points,
       list_max([len(run) FOR run IN regexp_split_to_array(letters, '[DL]')]) AS longest_win_run,
       list_max([len(run) FOR run IN string_split(letters, 'L')]) AS longest_unbeaten_run,
       len(letters) - len(ltrim(letters, letters[1])) AS current_run, last_played_at
FROM careers
