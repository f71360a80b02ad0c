"""I/O for input tables, text batches, output tables and scratch storage."""
