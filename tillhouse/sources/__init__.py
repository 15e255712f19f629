"""Data sources and sinks: drop folders of CSV extracts, Parquet tables and databases."""
