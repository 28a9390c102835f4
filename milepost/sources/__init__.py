"""I/O for input tables, raw feed files, outputs and scratch storage."""
