"""Batch reports and jobs."""
