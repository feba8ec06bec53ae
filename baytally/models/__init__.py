"""Statistical models trained on payment data. Every model is fitted with Spark aggregations."""
