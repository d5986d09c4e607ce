"""Models trained on the station history: forecasting, station clustering and anomaly detection."""
