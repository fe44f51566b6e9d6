SELECT response_id, topic, status_code,
       CASE WHEN status_code IS NULL THEN 'transport_error'
            WHEN status_code = 200 AND is_valid THEN 'ok'
            WHEN status_code = 200 THEN 'invalid_json'
            WHEN status_code = 429 THEN 'rate_limited'
            WHEN retryable THEN 'server_error'
            WHEN status_code IN (400, 401, 403, 404) THEN 'client_error'
            ELSE 'unexpected' END AS outcome,
       CASE WHEN retryable THEN 'retry' WHEN outcome = 'ok' THEN 'accept' ELSE 'fail' END AS action,
       CASE WHEN outcome IN ('ok', 'transport_error') THEN NULL
            WHEN status_code = 429 THEN coalesce(reset_seconds, 'unknown')
            ELSE substr(body, 1, 500) END AS detail
FROM checked_responses
