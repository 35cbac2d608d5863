"""Model training, persistence, scoring and comparison experiments."""
