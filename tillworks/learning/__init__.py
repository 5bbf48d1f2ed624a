"""Models that are trained on sales data, persisted, and reused without retraining."""
