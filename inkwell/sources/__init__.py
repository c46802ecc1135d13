"""Readers: tables, watched folders, the JSON-lines log and the record topic."""
