"""Structured Streaming jobs: continuous assessment loads, inbox arrival
monitoring and the incrementally maintained performance mart."""
