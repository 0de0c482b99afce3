"""Operators for preparing training text: search, joins, scans, rules,
extraction, tokenising and packing over very large document tables."""
