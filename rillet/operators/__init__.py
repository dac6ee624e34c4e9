"""DataFrame operators: records, joins, aggregates, windows, keyed tables, ordered sequences, schemas."""
