WITH tries AS (
    SELECT *, (row_number() OVER tried)::INT AS try_number,
           lag(retryable) OVER tried AS may_follow,
           epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER tried) AS waited,
           lead(response_id) OVER tried IS NULL AS is_last
    FROM (SELECT DISTINCT * EXCLUDE (body) FROM checked_responses)
    WINDOW tried AS (PARTITION BY run_id, topic ORDER BY fetched_at, response_id)
)
SELECT response_id, violation, run_id, topic, try_number, status_code
FROM tries, unnest([
    CASE WHEN NOT may_follow THEN 'after_final' WHEN waited < 30000000 THEN 'too_soon' END,
    CASE WHEN try_number > 4 THEN 'too_many' WHEN try_number < 4 AND is_last AND retryable THEN 'gave_up' END
]) AS broken(violation)
WHERE violation IS NOT NULL
