"""Model predictions, with holdout rows for evaluation."""
