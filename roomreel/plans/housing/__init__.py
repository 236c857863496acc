"""Student housing: ingestion of room and student records, and reports on the loaded tables."""
