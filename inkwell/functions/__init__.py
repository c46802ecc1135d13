"""Column expressions: file metadata, text, time rendering and reply parsing."""
