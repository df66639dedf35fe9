"""Reusable relational building blocks: lookups, rankings, pair generation and
graph traversal."""
