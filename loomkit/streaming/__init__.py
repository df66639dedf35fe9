"""Structured Streaming jobs over folders of arriving log files."""
