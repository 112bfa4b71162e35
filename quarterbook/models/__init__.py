"""Models trained on the filings: forecasting, classification, clustering and anomaly detection."""
