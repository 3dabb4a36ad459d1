"""I/O layer: explicit schemas, input tables, files, stored tables and scratch storage."""
