"""Streaming jobs. Each takes a session, the folder of input tables and optional settings."""
