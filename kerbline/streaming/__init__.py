"""Structured Streaming transformations and their shared settings and sinks."""
