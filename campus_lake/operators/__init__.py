"""Domain-free DataFrame operators: snapshot rules, deduplication, filters, joins, aggregates, ordering,
graph components, sketches and change history."""
