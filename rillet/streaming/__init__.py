"""Structured Streaming: materializing streams into tables, and tables of partial results."""
