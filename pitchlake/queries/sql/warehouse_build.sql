WITH gated AS (
    SELECT *, NOT list_has_any(needs, failing) AS built, len(list_filter(failing, lambda t: t = table_name))::INT AS failed
    FROM warehouse_refresh JOIN table_needs USING (table_name),
         (SELECT coalesce(list(table_name), []) AS failing FROM dq_suite WHERE NOT passed)
)
SELECT table_name, layer, CASE WHEN NOT built THEN 'skipped' WHEN failed > 0 THEN 'failed' ELSE 'passed' END AS status,
       CASE WHEN built THEN row_count END AS row_count, CASE WHEN built THEN failed END AS failed_checks
FROM gated
