"""Operators that prepare training text: extraction, filters, deduplication, scoring, packing.

Nothing else in the library imports this package.
"""
