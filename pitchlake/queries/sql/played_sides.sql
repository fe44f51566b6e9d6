SELECT * FROM match_sides WHERE match_status = 'FINISHED' AND edge IS NOT NULL
