"""Batch jobs: each composes sources and operators and commits its results to a warehouse."""
