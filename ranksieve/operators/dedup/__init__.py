"""Operators for chunking file contents and tracking duplicate chunks across files."""
