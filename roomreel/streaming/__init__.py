"""Structured Streaming jobs that incrementally update persistent tables from landing directories."""
