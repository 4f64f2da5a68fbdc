"""Models trained on claims data: segments, specialisms, forecasts, anomalies and fraud."""
