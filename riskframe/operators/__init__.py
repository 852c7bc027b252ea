"""DataFrame operators: cohort, point-in-time history, features, splits, metrics, drift, models."""
