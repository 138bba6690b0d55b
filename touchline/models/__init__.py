"""Training and inference for boosted-tree models with Spark ML."""
