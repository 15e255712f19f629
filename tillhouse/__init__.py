"""A retail sales warehouse on Spark that builds a validated snowflake schema and reports from CSV extracts."""

__version__ = "0.1.0"
