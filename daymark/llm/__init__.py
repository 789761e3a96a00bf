"""Preparation of training data for language models: extraction, filtering, deduplication, mixing and sharding."""
