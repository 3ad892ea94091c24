"""Input sources: Parquet tables, manually created report files and SQL databases."""
