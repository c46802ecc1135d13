"""Operators that turn a crawled document table into training data for language models."""
