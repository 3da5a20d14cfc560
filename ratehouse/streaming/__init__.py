"""Structured Streaming jobs whose output is independent of micro-batch boundaries, arrival order and restarts."""
