"""Read-only data quality checks on source data and layers. Each returns a DataFrame of findings."""
