SELECT * FROM fct_standings
