SELECT response_id, source_file, bucket, resource, league, season FROM located_responses
