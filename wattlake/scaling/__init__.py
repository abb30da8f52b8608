"""Utilities for exact joins, ranks and percentiles on heavily skewed data."""
