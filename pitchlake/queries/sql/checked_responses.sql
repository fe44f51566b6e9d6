-- The response log with a verdict on each body. DuckDB's own test lets NaN and trailing commas pass.
SELECT *,
       coalesce(json_valid(body) AND NOT regexp_matches(
           regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'), false) AS is_valid,
       status_code IS NULL OR status_code = 429 OR status_code BETWEEN 500 AND 599 AS retryable
FROM api_responses
