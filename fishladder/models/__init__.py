"""Statistical models. All passes over the data run in Spark; only parameters and aggregates are collected."""
