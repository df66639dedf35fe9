"""Preparation of text corpora for training language models: tokenizing,
packing, sharding, duplicate removal, quality, toxicity and language filters,
and web archives."""
