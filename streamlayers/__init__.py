"""Batch and streaming Spark jobs for the layers of a real-time e-commerce data warehouse."""
