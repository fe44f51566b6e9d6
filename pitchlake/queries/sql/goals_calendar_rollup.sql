WITH dated AS (
    SELECT *, year(match_date)::INT AS year_number, quarter(match_date)::INT AS quarter_of_year, month(match_date)::INT AS month_of_year
    FROM played_sides JOIN dim_date ON date_day = match_date
)
SELECT CASE grouping(year_number, quarter_of_year, month_of_year) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total' END AS level,
       year_number, quarter_of_year, month_of_year, count(*) // 2 AS played_matches, sum(team_score)::BIGINT AS goals,
       2 * avg(team_score) AS goals_per_match, count(*) FILTER (isodow(match_date) > 5) // 2 AS weekend_matches,
       count(DISTINCT team_id) AS teams
FROM dated
GROUP BY ROLLUP (year_number, quarter_of_year, month_of_year)
HAVING count(*) > 0
