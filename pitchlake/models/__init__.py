"""MLlib models trained on the entity tables and published to a table store."""
