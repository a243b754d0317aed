"""Operators that prepare training data: cleaning, matching, deduplication and token output.

Each module holds one operator with its own interface; ``jobs`` applies them to whole
tables.  Nothing else in the library imports this package.
"""
