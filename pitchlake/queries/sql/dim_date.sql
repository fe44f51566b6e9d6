SELECT strftime(day, '%Y%m%d')::INT AS date_key, day::DATE AS date_day
FROM range(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY) AS days(day)
