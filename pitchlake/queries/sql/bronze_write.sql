SELECT source_file, strlen(body) AS byte_count, md5(body) AS payload_md5
FROM winning_responses
WHERE regexp_full_match(league || resource, '[A-Za-z0-9]+') AND season BETWEEN 1000 AND 9999
