"""Structured Streaming jobs that read responses and price batches from landing directories."""
