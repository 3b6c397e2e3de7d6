"""Statistical models that provide expected values to compare actuals against."""
