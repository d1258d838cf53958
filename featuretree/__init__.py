"""featuretree: career features and decision trees on Spark."""
