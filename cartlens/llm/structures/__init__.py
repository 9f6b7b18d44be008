"""Task-local indexes and codes, built or queried over a bounded subset of rows."""
