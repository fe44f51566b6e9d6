"""Data quality checks and reports for diagnosing failures."""
