SELECT DISTINCT season.id AS season_id, filters.season AS season_year, season.startDate AS season_start_date,
       season.endDate AS season_end_date, season.currentMatchday AS season_current_matchday
FROM scorer_documents
