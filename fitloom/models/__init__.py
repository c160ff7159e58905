"""Model training and scoring jobs."""
