"""Preparing text for training language models: filtering, deduplication, mixing, sharding and tokens."""
