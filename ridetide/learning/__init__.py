"""ML models trained on historical data for prediction, correction, clustering and peer matching."""
