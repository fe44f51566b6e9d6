SELECT object_id, source_file, is_valid FROM checked_deliveries
