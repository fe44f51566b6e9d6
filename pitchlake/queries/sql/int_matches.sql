SELECT * EXCLUDE (source_file, object_id, seen_at, place, referees) FROM listed_matches WHERE object_id IS NULL
