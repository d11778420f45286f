"""Models for prediction, ranking and publisher grouping."""
