"""Models trained on the ledger: forecasts, overspend risk, peer groups and anomaly scores."""
