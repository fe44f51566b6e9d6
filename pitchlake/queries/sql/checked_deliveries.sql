-- The landed documents with a verdict on each payload.
SELECT *,
       coalesce(json_valid(raw_data) AND NOT regexp_matches(
           regexp_replace(raw_data, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'), false) AS is_valid,
       coalesce(resource IN ('standings', 'matches', 'scorers', 'teams'), false) AS is_known
FROM bronze_objects
