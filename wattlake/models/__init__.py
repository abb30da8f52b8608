"""Models trained on price history: forecasting, intraday shape clustering and daily anomaly detection."""
