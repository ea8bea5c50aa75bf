"""Generic DataFrame operators with no loan-specific logic.

All of them assume skewed input: one key, or one row and its duplicates, may make up a third of the data.
"""
