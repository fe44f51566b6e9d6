WITH summed AS (
    SELECT competition_id, season_id, competition_code, season_year, player_id, player_name,
           sum(COLUMNS(['played_matches', 'goals', 'assists']))::DOUBLE, sum(goals + assists)::DOUBLE AS contributions
    FROM scorer_counts
    LEFT JOIN competition_codes USING (competition_id) LEFT JOIN season_years USING (season_id) LEFT JOIN player_names USING (player_id)
    GROUP BY ALL
)
SELECT *, contributions / nullif(played_matches, 0) AS contribution_per_match,
       (rank() OVER (PARTITION BY competition_id, season_id ORDER BY contributions DESC, goals DESC))::INT AS player_rank
FROM summed
QUALIFY player_rank <= 10
