SELECT competition_id, min(competition_code) AS competition_code FROM int_competitions GROUP BY ALL
