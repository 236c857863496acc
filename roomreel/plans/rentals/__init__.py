"""Reports and derived tables built from film rental extracts."""
