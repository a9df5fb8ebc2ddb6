"""Batch jobs. Each takes a SparkSession and the folder of input tables, and returns its result."""
