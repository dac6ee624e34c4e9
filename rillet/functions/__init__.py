"""Column expressions: JSON payloads, text, zone-independent time, user functions."""
