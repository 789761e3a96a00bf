"""Machine learning models trained on the price history."""
