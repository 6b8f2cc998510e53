"""Data sources and storage: yearly CSV files, Parquet tables and shared scratch space."""
