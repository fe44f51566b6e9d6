SELECT source_file, bucket, resource, league, season, response_id, fetched_at, md5(body) AS body_md5
FROM winning_responses
