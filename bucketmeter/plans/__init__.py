"""Predefined jobs. Each takes a SparkSession and a deployment's data directory and returns a DataFrame."""
