"""Machine learning: features, training, evaluation and scoring."""
