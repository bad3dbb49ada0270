"""Classification, forecasting and anomaly detection models for the accident records."""
