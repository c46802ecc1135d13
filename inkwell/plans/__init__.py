"""Whole jobs over a folder of tables: read, transform, write, and return the result."""
