"""Ingest, clean and monitor event data with open-source Spark and Parquet tables."""
