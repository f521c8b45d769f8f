"""Model training, scoring and evaluation jobs."""
