"""Readers and writers for input tables, JSON files, databases, persisted tables and exports."""
