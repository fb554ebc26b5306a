"""Text corpus preparation for language-model training: extraction, filtering, deduplication, mixing and tokenisation.

Operators take and return DataFrames. They read only the columns listed in their docstrings, so other columns
never collide with their output. Nothing else in the library depends on this package.
"""
