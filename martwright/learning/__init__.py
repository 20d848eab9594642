"""ML models trained on sales data: segments, cancellation, categories, forecasts and anomalies."""
