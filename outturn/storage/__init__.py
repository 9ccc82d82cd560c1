"""Output storage: scratch tables, Parquet layers and CSV exports."""
