"""Feature encoders, value models, evaluation metrics and run tracking."""
