"""Training, evaluating and applying fraud classifiers."""
