"""Idempotent sinks that tolerate batch replays and job reruns."""
