"""Readers for the inputs the jobs consume and writers for their outputs."""
