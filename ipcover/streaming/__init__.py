"""Exclusive ranges maintained with Structured Streaming over a folder of range files."""
