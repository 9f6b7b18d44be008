"""Data I/O: readers with explicit schemas, lossless CSV and restartable table writes."""
