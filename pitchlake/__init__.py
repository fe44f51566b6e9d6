"""A football data warehouse on Spark: from logged API responses to validated marts and reports."""

__version__ = "0.1.0"
