"""Relational building blocks: changelog state, rankings, joins, aggregates."""
