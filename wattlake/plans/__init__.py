"""Batch jobs that combine operators with writes. Each is safe to rerun after an interruption."""
