"""Models trained on sales data. Each prediction job is evaluated on a holdout set against a simple baseline."""
