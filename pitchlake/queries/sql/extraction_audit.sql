SELECT run_id, topic, count(*) AS attempts,
       count(*) FILTER (status_code = 429) AS rate_limited,
       count(*) FILTER (status_code BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (status_code IS NULL) AS transport_errors,
       min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
       last(status_code ORDER BY fetched_at, response_id) AS final_status,
       last(CASE WHEN retryable THEN 'exhausted' WHEN status_code = 200 AND is_valid THEN 'succeeded' ELSE 'failed' END
            ORDER BY fetched_at, response_id) AS final_state,
       coalesce(sum(strlen(body)), 0)::BIGINT AS bytes_received
FROM (SELECT DISTINCT * FROM checked_responses)
GROUP BY run_id, topic
