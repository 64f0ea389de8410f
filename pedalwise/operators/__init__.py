"""Reusable DataFrame operators: dedupe, bounded joins, data tests, graphs, quantiles."""
