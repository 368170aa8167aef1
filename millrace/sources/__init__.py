"""Data sources and storage: export folders, their schemas, and Parquet tables."""
