"""Machine learning models trained on reviews and products."""
