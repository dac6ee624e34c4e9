"""Operators that turn a crawled corpus into training data: filters, deduplication, scoring, sharding and tokens."""
