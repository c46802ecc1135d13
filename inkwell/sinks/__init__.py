"""Writers: JSON lines, topic frames, the index table, quarantine tables, archiving."""
