"""Readers for the stored tables, the raw topics and the routing rules."""
