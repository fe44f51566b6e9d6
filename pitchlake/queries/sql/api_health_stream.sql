SELECT time_bucket(INTERVAL 10 MINUTE, fetched_at) AS window_start, count(*) AS responses,
       count(*) FILTER (status_code = 200) AS status_ok, count(*) FILTER (status_code = 429) AS rate_limited,
       count(*) FILTER (status_code BETWEEN 500 AND 599) AS server_errors, count(*) - count(status_code) AS transport_errors,
       responses - status_ok - rate_limited - server_errors - transport_errors AS other_failures,
       (rate_limited + server_errors + transport_errors) / responses AS retry_share
FROM (SELECT DISTINCT response_id, fetched_at, status_code FROM api_responses)
GROUP BY window_start
