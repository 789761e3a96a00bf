"""Readers and writers for external formats: price feeds, instrument lists, broker statements and exports."""
