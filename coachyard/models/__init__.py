"""Models trained on trip data for estimation, forecasting, clustering and anomaly detection."""
