"""Data sources: Parquet tables, budget CSVs, SQLite ledgers and the exchange rate service."""
