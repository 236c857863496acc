"""Spark jobs for student-housing ingestion and film-rental analytics."""

__version__ = "0.2.0"
