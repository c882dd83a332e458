"""DataFrame transformations. Thresholds, seeds and timestamps are passed as arguments."""
